"""Nearest neighbours by inner product through a hierarchical k-means tree.

A tree of cluster centres is fitted on a bounded sample, and every vector goes
down it to a leaf. A query walks the tree best bin first: a priority queue
holds the branches seen so far by their centre's inner product with the query,
so leaves come out in order of promise. How many of them a query visits is
widened until a sample of queries, compared with an exact search over all
rows, reaches the wanted recall. A query whose leaves hold too few vectors for
a full answer goes on to the next ones.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.llm.vectors import matrix, usable_vectors
from searchlens.session import checkpoint_root

TREE_SAMPLE = 20_000
CALIBRATION_QUERIES = 200
BRANCHES = 16
LEAF_ROWS = 250
# Fewer sampled vectors than this make no centre worth having.
LEAF_SAMPLE = 20
RECALL = 0.97
# Vectors compared in one task; larger subtrees are split, and queries go to each part.
PART_ROWS = 50_000
SLACK = 1e-9


@dataclass(frozen=True)
class CentreTree:
    """Centres by node number, and each node's children (none: a leaf). Node 0 is the root."""

    centres: np.ndarray
    children: tuple[tuple[int, ...], ...]

    def branch_of(self) -> np.ndarray:
        """For each node the child of the root that it lies under."""
        branch = np.zeros(len(self.children), np.int64)
        for node, below in enumerate(self.children):
            for child in below:
                branch[child] = branch[node] if node else child
        return branch

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by the nearest centre at each level."""
        at = np.zeros(len(vectors), np.int64)
        for node, below in enumerate(self.children):  # parents come before their children
            here = np.flatnonzero(at == node)
            if below and len(here):
                at[here] = np.array(below)[_nearest(vectors[here], self.centres[list(below)])]
        return at

    def leaves_by_promise(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first walk."""
        score = self.centres @ query
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (-score[child], child))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * vectors @ centres.T).argmin(1)


def fit_tree(sample: np.ndarray, rows: int, steps: int = 8) -> CentreTree:
    """A tree whose leaves hold about ``LEAF_ROWS`` of ``rows`` vectors, if the sample is large enough for that."""
    random = np.random.default_rng(0)
    centres, children, queue = [sample.mean(0)], [()], [(0, sample)]
    smallest = max(LEAF_SAMPLE, LEAF_ROWS * len(sample) / max(rows, 1))
    for node, held in queue:
        k = min(BRANCHES, int(len(held) / smallest))
        if k < 2:
            continue
        middle = held[random.choice(len(held), k, replace=False)]
        for _ in range(steps):
            nearest = _nearest(held, middle)
            sizes = np.bincount(nearest, minlength=k)
            sums = np.zeros_like(middle)
            np.add.at(sums, nearest, held)
            middle = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], middle)
        nearest = _nearest(held, middle)
        used = np.unique(nearest)
        if len(used) < 2:
            continue
        children[node] = tuple(range(len(centres), len(centres) + len(used)))
        for child, group in zip(children[node], used):
            centres.append(middle[group])
            children.append(())
            queue.append((child, held[nearest == group]))
    return CentreTree(np.array(centres), tuple(children))


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray, k: int,
               visited: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector number and score of each query's ``k`` best, ties to the smaller id, itself left out.

    Matrix products only preselect. Scores are then summed component by
    component, so that equal vectors score alike wherever they stand.
    """
    scores = queries @ vectors.T
    scores[query_ids[:, None] == vec_ids[None, :]] = -np.inf
    if visited is not None:
        scores[~visited] = -np.inf
    if len(vectors) > k:
        least = np.partition(scores, len(vectors) - k, axis=1)[:, len(vectors) - k]
    else:
        least = np.full(len(queries), -np.inf)
    q, v = np.nonzero((scores >= (least - SLACK * (1 + np.abs(least)))[:, None]) & (scores > -np.inf))
    exact = np.zeros(len(q))
    for d in range(queries.shape[1]):
        exact += queries[q, d] * vectors[v, d]
    order = np.lexsort((vec_ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], v[place < k], exact[place < k]


def _sampled(vectors: DataFrame, rows: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).toArrow()


def leaves_to_visit(tree: CentreTree, placed: DataFrame, queries: pa.Table, k: int) -> int:
    """The fewest leaves with which the sampled ``queries`` find the wanted share of their true neighbours."""
    vectors, ids = matrix(queries["embedding"]), queries["vec_id"].to_numpy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q, v, score = best_pairs(vectors, ids, matrix(batch.column(1)), batch.column(0).to_numpy(), k)
            yield pa.RecordBatch.from_arrays([pa.array(q), batch.column(2).take(pa.array(v)), pa.array(score)], ["query", "leaf", "score"])

    found = placed.select("vec_id", "embedding", "leaf").mapInArrow(search, "query bigint, leaf bigint, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"))
    nearest = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "leaf").toArrow()
    if not nearest.num_rows:
        return len(tree.children)
    order = [{leaf: i for i, leaf in enumerate(tree.leaves_by_promise(v))} for v in vectors]
    needed = np.sort([order[q][leaf] + 1 for q, leaf in zip(nearest["query"].to_pylist(), nearest["leaf"].to_pylist())])
    return int(needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))])


def nearest_vectors(table: DataFrame, is_query: str, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for each row that fits the SQL condition ``is_query``: ``query_id, rank, vec_id, score``.

    Nearness is the inner product in double precision; ties go to the smaller
    id. A row never finds itself. Rows without an id, without a direction
    (null, zero, null or non-finite components), or of another length than
    most take no part. Rows with one id count as one, with the smallest of their
    vectors. Other columns are ignored; without queries or candidates the
    result is empty.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    usable = (usable_vectors(table, vec_id, embedding).where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
              .withColumn("length", F.size("embedding")))
    lengths = usable.groupBy("length").count().orderBy(F.desc("count"), "length").limit(1).collect()
    schema = "query_id bigint, vec_id bigint, score double"
    if not lengths:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vectors = usable.where(F.col("length") == lengths[0]["length"]).select("vec_id", "embedding")
    tree = fit_tree(matrix(_sampled(vectors, TREE_SAMPLE)["embedding"]), lengths[0]["count"])
    branch = tree.branch_of()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), pa.array(branch[leaf])], ["vec_id", "embedding", "leaf", "branch"])

    placed = vectors.mapInArrow(place, "vec_id bigint, embedding array<double>, leaf bigint, branch bigint").checkpoint()
    queries = placed.where(is_query)
    visits = leaves_to_visit(tree, placed, _sampled(queries.select("vec_id", "embedding"), CALIBRATION_QUERIES), k)
    in_leaf = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}
    in_branch: Counter[int] = Counter()
    for leaf, rows in in_leaf.items():
        in_branch[int(branch[leaf])] += rows
    parts = {b: -(-rows // PART_ROWS) for b, rows in in_branch.items()}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, to_branch, to_part, leaves = [], [], [], []
            for i, query in enumerate(matrix(batch.column(1))):
                by_branch: dict[int, list[int]] = {}
                candidates = -1  # the query itself is none
                for visited, leaf in enumerate(tree.leaves_by_promise(query)):
                    if visited >= visits and candidates >= k:
                        break
                    candidates += in_leaf.get(leaf, 0)
                    by_branch.setdefault(int(branch[leaf]), []).append(leaf)
                for b, inside in by_branch.items():
                    for part in range(parts.get(b, 0)):
                        row.append(i), to_branch.append(b), to_part.append(part), leaves.append(inside)
            sent = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*sent.columns, pa.array(to_branch, pa.int64()), pa.array(to_part, pa.int64()), pa.array(leaves, pa.list_(pa.int64()))],
                ["query_id", "query", "branch", "part", "leaves"])

    asked = queries.select("vec_id", "embedding").mapInArrow(
        walk, "query_id bigint, query array<double>, branch bigint, part bigint, leaves array<bigint>")
    in_part = F.coalesce(*(F.when(F.col("branch") == b, F.pmod(F.xxhash64("vec_id"), F.lit(n))) for b, n in parts.items()))
    held = placed.withColumn("part", in_part.cast("long"))

    def compare(asking: pa.Table, present: pa.Table) -> pa.Table:
        out = []
        if asking.num_rows and present.num_rows:
            candidates, ids, leaf = matrix(present["embedding"]), present["vec_id"].to_numpy(), present["leaf"].to_numpy()
            for at in range(0, asking.num_rows, 256):
                some = asking.slice(at, 256)
                visited = np.zeros((some.num_rows, len(tree.children)), bool)
                for i, leaves in enumerate(some["leaves"].to_pylist()):
                    visited[i, leaves] = True
                own = some["query_id"].to_numpy()
                q, v, score = best_pairs(matrix(some["query"]), own, candidates, ids, k, visited[:, leaf])
                out.append(pa.table({"query_id": own[q], "vec_id": ids[v], "score": score}))
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.concat_tables([empty, *out])

    found = asked.groupBy("branch", "part").cogroup(held.groupBy("branch", "part")).applyInArrow(compare, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{input_dir}/embeddings.parquet"), "vec_id % 20 = 0")
