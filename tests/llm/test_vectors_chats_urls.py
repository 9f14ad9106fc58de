"""Embedding, chat and URL operators, against brute force and exact round trips. All rows are made up for the tests."""

import numpy as np
import pytest

from searchlens.llm import chat_format, url_filter, vector_dedup, vector_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def vectors(spark):
    random = np.random.default_rng(3)
    base = random.standard_normal((300, 16))
    near = np.repeat(base[:5], 20, axis=0) + 0.08 * random.standard_normal((100, 16))
    rows = [(i, [float(np.float32(x)) for x in v], "x") for i, v in enumerate(np.vstack([base, near, base[7:8], base[7:8]]))]
    odd = [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"), (903, [], "x"), (904, [None] * 16, "x")]
    return np.array([r[1] for r in rows]), spark.createDataFrame(rows + odd, SCHEMA)


def test_links_equal_brute_force(spark):
    values, table = vectors(spark)
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(1) - 1
    got = {r["vec_id"]: r for r in vector_dedup.link_vectors(table).collect()}
    assert [got[i]["n_links"] for i in range(len(values))] == links.tolist()
    assert got[400]["component_id"] == 7 and not got[400]["kept"]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))


@pytest.mark.parametrize("block_rows", [2_000, 2])
def test_chains_of_links_are_one_component(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(4)
    angles, values = np.radians([0, 40, 20, 80, 60]), []  # only steps of 20 degrees are links
    for _ in range(12):
        one, other = np.linalg.qr(random.standard_normal((16, 2)))[0].T
        values += [np.cos(a) * one + np.sin(a) * other for a in random.permutation(angles)]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(values)], SCHEMA)
    near = np.array(values) @ np.array(values).T >= 0.9
    label = np.arange(len(values))
    for _ in values:
        label = np.where(near, label[None, :], len(values)).min(1)
    got = sorted((r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in vector_dedup.link_vectors(table).collect())
    assert got == [(i, near[i].sum() - 1, c, i == c) for i, c in enumerate(label)]


def test_neighbours_reach_recall(spark):
    values, table = vectors(spark)
    rows = vector_search.nearest_vectors(table, "vec_id % 20 = 0", k=10).collect()
    hits = 0
    for query in range(0, len(values), 20):
        scores = values @ values[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:10]) & {r["vec_id"] for r in rows if r["query_id"] == query})
    assert hits >= 0.9 * 10 * len(range(0, len(values), 20))
    assert vector_search.nearest_vectors(table.limit(0), "true").count() == 0


def test_repeated_rows_count_once(spark):
    values, table = vectors(spark)
    once = sorted(map(tuple, vector_search.nearest_vectors(table, "vec_id % 20 = 0", k=10).collect()))
    repeated = table.unionByName(table.where("vec_id % 4 = 0"))
    assert sorted(map(tuple, vector_search.nearest_vectors(repeated, "vec_id % 20 = 0", k=10).collect())) == once


def test_small_leaves_still_give_all_neighbours(spark, monkeypatch):
    centres = np.eye(16)[:3]
    tree = vector_search.CentreTree(np.vstack([centres.mean(0), centres]), ((1, 2, 3), (), (), ()))
    monkeypatch.setattr(vector_search, "fit_tree", lambda sample, rows: tree)
    noise = 0.02 * np.random.default_rng(6).standard_normal((205, 16))
    values = np.repeat(centres, [100, 100, 5], axis=0) + noise  # the last leaf holds fewer than are asked for
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(values)], SCHEMA)
    rows = vector_search.nearest_vectors(table, "vec_id < 60 or vec_id = 200", k=10).collect()
    found = [sum(r["query_id"] == query for r in rows) for query in (*range(60), 200)]
    assert found == [10] * 61


def test_events_fold_and_read_back(spark):
    tricky = "</turn>\n<turn user> <\\turn \\"
    log = [(1, 0, 0, "message", "user", "draft"), (1, 1, 0, "edit", None, tricky), (1, 2, 1, "delta", "assistant", "wrong"),
           (1, 3, 1, "regenerate", None, None), (1, 4, 1, "delta", None, "Hel"), (1, 5, 1, "delta", None, "lo"), (1, 5, 1, "delta", None, "lo"),
           (2, 0, 0, "message", "a>b%3E", None)]
    events = spark.createDataFrame(log, "conversation long, seq long, message long, kind string, role string, text string")
    out = chat_format.render_conversations(events).orderBy("conversation")
    rows = out.select(chat_format.read_turns(out["formatted"]).alias("turns"),
                      chat_format.read_loss_text(out["formatted"], out["loss_spans"]).alias("loss")).collect()
    assert [tuple(t) for t in rows[0]["turns"]] == [("user", tricky), ("assistant", "Hello")] and rows[0]["loss"] == "Hello"
    assert [tuple(t) for t in rows[1]["turns"]] == [("a>b%3E", "")] and rows[1]["loss"] == ""


def test_url_rules(spark):
    urls = {"http://A.example.NET/en/1?q": "allow", "http://x.net/": "block", "http://x.net": "allow", "http://spam-farm.org/": "block",
            "http://spam-farm.org/fr/": "allow", "http://notspam-farms.org/": "allow", "no scheme": "allow", None: "allow", "": "allow"}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = [r["verdict"] for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got == list(urls.values())
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
