"""Hard negatives against a search of all pairs. All vectors are made up for the tests."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def all_pairs(rows, anchors, count=5):
    usable = {}
    for i, label, vector, _ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = tuple(math.floor(float(np.float32(x)) * 256) for x in vector)
            usable[i] = min(usable.get(i, (label, whole)), (label, whole))
    out = []
    for a in filter(anchors, usable):
        label, vector = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, l == label) for i, (l, other) in usable.items() if i != a)
        for score, p, _ in [s for s in scored if s[2]][:count]:
            fits = [(s, i) for s, i, same in scored if not same and 80 * -score <= 100 * -s <= 100 * -score][:count]
            out += [(a, p, rank + 1, i, -score, -s) for rank, (s, i) in enumerate(fits)]
    return sorted(out)


def table(random, size, clusters=12, width=6):
    centres = random.standard_normal((clusters, width))
    rows = [(i, int(random.integers(3)), [float(x) for x in centres[random.integers(clusters)] + random.normal(0, 0.2, width)], "x") for i in range(size)]
    rows += [(size + i, i % 3, [float(x) for x in centres[0]], "x") for i in range(200)]  # many equal vectors
    odd = [None, [], [0.0] * width, [1.0, None], [float("nan")] * width, [float("inf")] * width, [1.0, 2.0]]
    return rows + [(900_000 + 10 * i, 1, v, "x") for i, v in enumerate(odd)] + [(900_100, None, [1.0] * width, "x"), (None, 1, [1.0] * width, "x"), rows[0], rows[10]]


@pytest.mark.parametrize("block_rows", [2_048, 16])
def test_negatives_equal_a_search_of_all_pairs(spark, monkeypatch, block_rows):
    for name, value in (("BLOCK_ROWS", block_rows), ("GROUP_ROWS", block_rows), ("TASK_ZONES", block_rows), ("TASK_BLOCKS", 4)):
        monkeypatch.setattr(hn, name, value)
    rows = table(np.random.default_rng(4), 700)
    found = hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, lambda i: i % 10 == 0)


def test_tables_without_rows_or_anchors(spark):
    assert hn.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    assert hn.mine_hard_negatives(spark.createDataFrame([(1, 1, [1.0], "x")], SCHEMA), F.lit(False)).collect() == []
    assert hn.mine_hard_negatives(spark.createDataFrame([(1, 1, [1.0], "x")], SCHEMA), F.lit(True)).collect() == []


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = hn.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_zone_maps_save_reading(spark):
    """In clustered data, bounds rule most blocks out."""
    random = np.random.default_rng(0)
    vectors = np.repeat(random.standard_normal((64, 8)), 32, axis=0) + random.normal(0, 0.01, (2_048, 8))
    zones = [{"low": b.min(0), "high": b.max(0), "low_label": 0, "high_label": 1} for b in vectors.reshape(64, 32, 8)]
    windows = [{"anchor_id": i, "window": 0, "low": 0.9 * float(v @ v), "high": np.inf} for i, v in enumerate(vectors[::32])]
    anchors = hn.Anchors({"ids": range(64), "labels": [0] * 64, "values": vectors[::32].ravel(), "windows": windows}, True)
    reached = anchors.bounds(zones)[1]
    assert reached.diagonal().all() and reached.mean() < 0.25
