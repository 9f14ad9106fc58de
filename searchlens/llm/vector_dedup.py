"""Near-duplicate embeddings, found by counting collisions in many one-dimensional projections.

Unit vectors are projected on many directions and sorted along each. Vectors
that are close in space are close in every projection, so a window centred on
one of them holds the other again and again. The dense middle of a projection
tells little apart, so a vector enters only those projections in which it lies
farthest out. Pairs that meet often enough, in two tables of directions, are
verified: distant vectors rarely do, as tables are drawn independently.

Vectors that lie farthest out in the same places of the first two tables have
met twice by that alone. They form a bundle, and from there on bundles meet
instead of their members, so a large cluster of near copies makes few pairs. Two bundles
stay a pair unless their centres lie too far apart for any two members to be
near; only what then hangs together is compared vector by vector.

The directions are signed sums of a few random base directions. A vector lies
farthest out on the sums of the base directions on which it lies farthest out
itself, so these are found without computing the others: the number of
directions grows with the vectors, the work per vector hardly does.

The projections of two unit vectors on a random direction are two normal
variables correlated by their cosine. Pairs drawn that way show how many
tables it takes until pairs at the threshold meet in two of them with the
wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import acos, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.groups import first_reached
from searchlens.llm.vectors import matrix, usable_vectors
from searchlens.operators.components import connected_components
from searchlens.session import checkpoint_root

# Vectors that a projection holds on average.
TAIL_ROWS = 2
RECALL = 0.998
SIMULATED_PAIRS = 10_000
MOST_BASES = 256
BLOCK_ROWS = 2_000
SEED = 20_240_101
# Angles closer than this are taken as equal before vectors are compared.
ROUNDING = 1e-6
# An odd number that spreads keys over 64 bits.
HASH_FACTOR = np.int64(0x1E3779B97F4A7C15)


@dataclass(frozen=True)
class Projections:
    """``tables`` sets of ``bases`` base directions, summed ``summed`` at a time, and half the width of the window."""

    tables: int
    bases: int
    summed: int
    window: float


def calibrated(rows: int, cosine: float) -> Projections:
    """Projections for ``rows`` vectors that find pairs of at least ``cosine`` with the wanted recall."""
    summed, bases = 2, 3
    while rows * (summed + 1) > TAIL_ROWS * 2**summed * comb(bases, summed):
        bases += 1
        if bases > MOST_BASES:
            summed, bases = summed + 1, summed + 2
    window = max(2.5 * (2 - 2 * cosine) ** 0.5, 0.01)
    random = np.random.default_rng(SEED)
    met, tables = np.zeros(SIMULATED_PAIRS), 0
    while np.mean(met >= 2) < RECALL:
        one, noise = random.standard_normal((2, SIMULATED_PAIRS, bases))
        (tail, value), (other_tail, other_value) = (
            farthest_sums(values, summed) for values in (one, cosine * one + (1 - cosine**2) ** 0.5 * noise))
        near = np.abs(value[:, :, None] - other_value[:, None, :]) <= window
        met += (near & (tail[:, :, None] == other_tail[:, None, :])).any((1, 2))
        tables += 1
    return Projections(tables, bases, summed, window)


def farthest_sums(values: np.ndarray, summed: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row of base projections: the directions it lies farthest out on, as numbers, and its projections on them."""
    far = np.sort(np.argpartition(-np.abs(values), summed, axis=1)[:, :summed + 1], axis=1)
    value = np.take_along_axis(values, far, axis=1)
    signed = 2 * far.astype(np.int64) + (value > 0)
    tails, sums = [], []
    for chosen in combinations(range(summed + 1), summed):
        tails.append(signed[:, chosen] @ (2 * values.shape[1]) ** np.arange(summed, dtype=np.int64))
        sums.append(np.abs(value[:, chosen]).sum(1) / summed**0.5)
    return np.stack(tails, 1), np.stack(sums, 1)


def placed(units: np.ndarray, plan: Projections) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per unit vector: its bundle, and the directions it enters with its projections on them, table after table."""
    tails, values = [], []
    for table in range(plan.tables):
        bases = np.random.default_rng((SEED, table)).standard_normal((units.shape[1], plan.bases))
        tail, value = farthest_sums(units @ bases, plan.summed)
        tails.append(tail)
        values.append(value)
    # A number for the places in the first two tables; a chance repeat only adds pairs to verify.
    bundle = np.full(len(units), units.shape[1], np.int64)
    for tail in np.hstack(tails[:2]).T:
        bundle = (bundle ^ bundle >> 29) * HASH_FACTOR + tail
    return bundle, np.hstack(tails), np.hstack(values)


def link_vectors(table: DataFrame, cosine: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Each vector's place among near duplicates: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors found with at least ``cosine``,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the vector that has it. Vectors without a direction (null, zero, or with
    null or non-finite components) link with nothing, and so do vectors of
    different lengths. Equal vectors are represented by one of them, so large
    groups of copies cost no more than one vector. Other columns are ignored,
    and an empty table gives an empty result.
    """
    checkpoint_root(table.sparkSession)
    usable = usable_vectors(table, vec_id, embedding)
    groups = usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    plan = calibrated(groups.count(), cosine)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for length in np.unique(lengths):
                same = batch.filter(pa.array(lengths == length))
                for at in range(0, same.num_rows, BLOCK_ROWS):
                    part = same.slice(at, BLOCK_ROWS)
                    vectors = matrix(part.column(1))
                    bundle, tails, values = placed(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), plan)
                    ends = pa.array(np.arange(len(tails) + 1, dtype=np.int32) * tails.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(np.full(len(tails), length, np.int32)), pa.array(bundle),
                         pa.ListArray.from_arrays(ends, pa.array(tails.ravel())),
                         pa.ListArray.from_arrays(ends, pa.array(values.astype(np.float32).ravel()))],
                        ["node", "length", "bundle", "tails", "values"])

    id_type = groups.schema["node"].dataType.simpleString()
    places = groups.select("node", "embedding").mapInArrow(
        project, f"node {id_type}, length int, bundle long, tails array<long>, values array<float>").checkpoint()
    entries = (places.select("bundle", "length", F.posexplode(F.arrays_zip("tails", "values")).alias("at", "entry"))
               .groupBy("length", F.floor(F.col("at") / (plan.summed + 1)).cast("int").alias("table"), F.col("entry.tails").alias("tail"), "bundle")
               .agg(F.min("entry.values").alias("low"), F.max("entry.values").alias("high")).checkpoint())
    near = (entries.alias("a").join(entries.alias("b"), ["length", "table", "tail"]).where("a.bundle < b.bundle")
            .where(F.greatest(F.col("a.low") - F.col("b.high"), F.col("b.low") - F.col("a.high")) <= plan.window))
    candidates = (near.groupBy(F.col("a.bundle").alias("src"), F.col("b.bundle").alias("dst"))
                  .agg(F.min("table").alias("first"), F.max("table").alias("last"))
                  .where("first < last").select("src", "dst").checkpoint())
    checked = _verified(groups, places.select("node", "bundle"), candidates, cosine)
    links = checked.where("node != linked").select(F.col("node").alias("src"), F.col("linked").alias("dst"))
    reached = connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")), links)
    counts = checked.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (groups.join(counts, "node", "left").join(reached, "node", "left")
             .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    # Vectors without a direction find no group here.
    every = table.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    return every.join(nodes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))


def _angle(one: str, other: str) -> Column:
    def product(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), product(one, other) / F.sqrt(product(one, one)) / F.sqrt(product(other, other)))))


def _within_reach(groups: DataFrame, bundles: DataFrame, shared: DataFrame, candidates: DataFrame, cosine: float) -> DataFrame:
    """The candidates that may hold a pair of at least ``cosine``.

    Angles obey the triangle inequality: members of two bundles are no nearer
    than the centres, less the radius of each bundle. So no such pair is lost.
    """
    vectors = groups.select("node", "embedding").join(bundles, "node")
    centres = bundles.groupBy("bundle").agg(F.min("node").alias("node")).join(groups.select("node", "embedding"), "node").select(
        "bundle", F.col("embedding").alias("centre"))
    radii = (vectors.join(shared, "bundle").join(centres, "bundle").groupBy("bundle")
             .agg(F.max(_angle("embedding", "centre")).alias("radius")))
    balls = centres.join(radii, "bundle", "left").select("bundle", "centre", F.coalesce("radius", F.lit(0.0)).alias("radius")).checkpoint()
    one, other = (balls.toDF(end, f"{end}_centre", f"{end}_radius") for end in ("src", "dst"))
    apart = _angle("src_centre", "dst_centre") - F.col("src_radius") - F.col("dst_radius")
    return candidates.join(one, "src").join(other, "dst").where(apart <= acos(cosine) + ROUNDING).select("src", "dst").checkpoint()


def _verified(groups: DataFrame, bundles: DataFrame, candidates: DataFrame, cosine: float) -> DataFrame:
    """``node, links, linked``: vectors linked with a node, and one node for all that links connect, per pair of blocks."""
    shared = bundles.groupBy("bundle").count().where("count > 1").select("bundle")
    close = _within_reach(groups, bundles, shared, candidates, cosine)
    ends = close.select(F.col("src").alias("node")).union(close.select("dst")).union(shared)
    related = connected_components(ends, close).withColumnRenamed("node", "bundle")
    family = bundles.join(related, "bundle").select("node", "component").checkpoint()
    # What candidates connect is compared in blocks, and every two blocks of a family meet once.
    blocks = family.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    members = family.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    meeting = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", "node", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))

    def verify(part: pa.Table) -> pa.Table:
        node, block, copies = (part[c].to_numpy() for c in ("node", "block", "copies"))
        vectors = matrix(part["embedding"])
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        near = units @ units.T >= cosine
        np.fill_diagonal(near, False)
        if part["one"][0] != part["two"][0]:
            near &= block[:, None] != block[None, :]  # pairs inside a block are counted where it meets itself
        return pa.table({"node": node, "links": near @ copies, "linked": node[first_reached(near)]})

    id_type = groups.schema["node"].dataType.simpleString()
    return (meeting.join(groups, "node").groupBy("component", "one", "two")
            .applyInArrow(verify, f"node {id_type}, links bigint, linked {id_type}").checkpoint())


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.9."""
    return link_vectors(spark.read.parquet(f"{input_dir}/embeddings.parquet"))
