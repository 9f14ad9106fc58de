"""Operators checked against brute-force versions on small made-up rows."""

import random

from pyspark.sql import functions as F

from searchlens.operators.components import connected_components
from searchlens.operators.counting import distinct_id_counts
from searchlens.operators.ranking import top_n_per_group


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    # A long chain, whose diameter needs many propagation rounds.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    nodes += [f"c{i:03d}" for i in range(41)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == _union_find(nodes, edges)


def test_distinct_id_counts_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice(["x", "y", "z", None]), rnd.choice([0, 1, None]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, id string, f int")
    got = {r.k: (r.search_sessions, r.flagged) for r in
           distinct_id_counts(df, ["k"], "id", {"flagged": F.coalesce(F.col("f") == 1, F.lit(False))}).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        ids = {i for kk, i, _ in rows if kk == k and i is not None}
        flagged = {i for kk, i, f in rows if kk == k and i is not None and f == 1}
        want[k] = (len(ids), len(flagged))
    assert got == want


def test_salted_top_n_equals_plain_ranking(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["g1", "g2", None]), f"t{i}", rnd.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, t string, v int")
    got = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("t").asc()], 5, tiebreak_col="t", salt_buckets=8)
    want = {}
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        for i, r in enumerate(ranked, 1):
            want[(g, i)] = r[1]
    assert {(r.g, r["rank"]): r.t for r in got.collect()} == want


def test_spread_null_key_join_equals_plain_left_join(spark):
    from searchlens.operators.joins import left_join_spread

    rnd = random.Random(9)
    # Made-up rows: most left keys are NULL, some repeat, some have no partner.
    left = spark.createDataFrame([(i, rnd.choice([None, None, None, "a", "b", "c"])) for i in range(200)],
                                 "id int, k string")
    right = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "rk string, v int")
    for how in ("left", "left_anti"):
        got = sorted(map(tuple, left_join_spread(left, right, F.col("k"), "rk", ["id"], how).collect()), key=repr)
        want = sorted(map(tuple, left.join(right, left.k == right.rk, how).collect()), key=repr)
        assert got == want


def test_hourly_windows_match_one_window_per_session(spark):
    import datetime as dt

    from pyspark.sql import Window

    from searchlens.operators.session_order import latest_value, previous_value

    rnd = random.Random(21)
    # Made-up rows: one hot session holding most rows, several small ones, NULL values in between.
    rows = []
    for i in range(600):
        s = "hot" if i % 3 else rnd.choice(["s1", "s2", "s3", "s4"])
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i * 70 + rnd.randint(0, 3))
        rows.append((s, "d", ts, i, rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "s string, d string, ts timestamp_ntz, seq int, v string")
    order = ["ts", "seq"]
    w = Window.partitionBy("s", "d").orderBy(*order)
    want_lag = {r.seq: r.p for r in df.select("seq", F.lag("v").over(w).alias("p")).collect()}
    want_last = {r.seq: r.p for r in df.select(
        "seq", F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("p")).collect()}
    got_lag = {r.seq: r.p for r in previous_value(df, ["s", "d"], *order, "v", "p").collect()}
    got_last = {r.seq: r.p for r in latest_value(df, ["s", "d"], *order, "v", "p").collect()}
    assert got_lag == want_lag
    assert got_last == want_last


def test_components_of_a_long_chain_with_the_smallest_node_last(spark):
    from searchlens.operators.components import connected_components

    chain = [*range(1, 302), 0]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    labels = connected_components(spark.createDataFrame([(n,) for n in chain], "node long"), edges).collect()
    assert len(labels) == 302 and {r["component"] for r in labels} == {0}


def test_only_valid_json_gives_a_text(spark):
    from searchlens.functions.columns import json_text

    # Texts broken on purpose, after two valid ones.
    texts = ['{"id": "a"}', '{"b": 1, "b": 2, "id": "a"} ', "{'id': 'a'}", '{"id": "a"}]', '{"id": "a"}],{"b": 1}', '{"id": NaN}', '{"id": "a"} x', '{"id": "a\tb"}', '{"id": "a"},{"b": 1}', '{"id": "a"', None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string")
    assert [r["id"] for r in df.orderBy("n").select(json_text(df["t"], "id").alias("id")).collect()] == ["a", "a"] + [None] * 9
