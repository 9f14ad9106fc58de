"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

All rows are laid along a Hilbert curve, so that rows close in space lie close
in order, and written to Parquet in blocks. A block's zone map holds the least
and greatest value of every dimension. From it, interval arithmetic bounds the
inner product of an anchor with any row of the block, and the anchor reads only
blocks that can reach the scores it looks for.

What an anchor looks for are windows of scores: at first any score, for its
positives, and then a window below each positive, for its negatives. Each search
first reads the blocks that promise the highest scores. The least score found
there raises the windows, and the second pass reads whatever blocks may still
hold something better. So results are exact however well the blocks are cut:
evenly spread vectors only make anchors read more of them.

Anchors travel in groups, as rows of the same form as blocks, and a task
compares one group with a bounded number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.llm.vectors import matrix
from searchlens.session import new_checkpoint_path

BLOCK_ROWS = 2_048
GROUP_ROWS = 1_024
# Blocks that a task compares with a group of anchors, and zone maps that it looks at in one go.
TASK_BLOCKS = 8
TASK_ZONES = 4_096
# Blocks that each anchor reads in the first pass of a search.
FIRST_BLOCKS = 2
# The curve runs through the directions along which a sample of the rows varies most.
CURVE_DIRECTIONS, CURVE_BITS, CURVE_SAMPLE = 10, 6, 5_000

BLOCK = ("block bigint, ids array<bigint>, labels array<bigint>, values array<double>, low array<double>, high array<double>, "
         "low_label bigint, high_label bigint")
FOUND = "group bigint, anchor_id bigint, window int, vec_id bigint, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of the rows of ``cells``, whose columns are numbers of ``bits`` bits."""
    axes = cells.T.astype(np.int64).copy()
    # From the largest cubes to the smallest, turn each cube so that the curve enters and leaves it where its neighbours do.
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in axes:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(flip, lower, swap)
            if axis is not axes[0]:
                axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    keys = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def usable_rows(vectors: DataFrame, anchors: Column, scale: int, vec_id: str, label: str, embedding: str) -> DataFrame:
    """``vec_id, label, is_anchor, values`` of the rows that take part, with whole numbers as values; one row per id."""
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).cast("bigint").alias("label"),
                          F.coalesce(anchors, F.lit(False)).alias("is_anchor"), F.col(embedding).cast("array<double>").alias("values"))
    bad = F.exists("values", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad)
    whole = rows.withColumn("values", F.transform("values", lambda x: F.floor(x * scale).cast("double")))
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "is_anchor", "values")).alias("row")).select("vec_id", "row.*")


def along_curve(rows: DataFrame) -> DataFrame:
    """``rows`` with values of one length and their place on the curve, ``key``."""
    width = rows.agg(F.max(F.size("values"))).first()[0] or 0
    rows = rows.withColumn("values", F.concat("values", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("values"))))
    sample = matrix(rows.orderBy(F.xxhash64("vec_id")).limit(CURVE_SAMPLE).select("values").toArrow()["values"]) if width else np.zeros((0, 0))
    directions = np.linalg.svd(sample - sample.mean(0), full_matrices=False)[2][:CURVE_DIRECTIONS].T if len(sample) else np.zeros((width, 1))
    places = sample @ directions
    low, high = (places.min(0), places.max(0)) if len(places) else (np.zeros(1), np.ones(1))

    def add_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["values"]) if width else np.zeros((len(batch), 0))
            share = (vectors @ directions - low) / np.maximum(high - low, 1e-9)
            cells = np.clip(share * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
            yield batch.append_column("key", pa.array(hilbert_keys(cells, CURVE_BITS)))

    return rows.mapInArrow(add_key, "vec_id bigint, label bigint, is_anchor boolean, values array<double>, key bigint")


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` in the order of the curve, ``size`` of them in each row of the result, with the zone map of each block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while len(held) >= size:
                yield block_row(number, held[:size])
                number, held = number + 1, held[size:]
        if held:
            yield block_row(number, held)

    def block_row(number: int, rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by("vec_id")
        vectors, labels = matrix(rows["values"]) if len(rows["values"][0]) else np.zeros((len(rows), 0)), rows["label"].to_numpy()
        columns = [number, rows["vec_id"].to_numpy(), labels, vectors.ravel(), vectors.min(0), vectors.max(0), labels.min(), labels.max()]
        return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], BLOCK.replace(",", "").split()[::2])

    # Rows with one key are dealt by id, so a large group of equal vectors fills many blocks.
    ordered = rows.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id")
    return ordered.select("vec_id", "label", "values").mapInArrow(pack, BLOCK)


class Anchors:
    """A group of anchors with what they look for: ``windows`` of scores per anchor, from ``low`` to ``high``."""

    def __init__(self, row: dict, same_label: bool):
        self.ids, self.labels = np.array(row["ids"]), np.array(row["labels"])
        self.vectors = np.array(row["values"]).reshape(len(self.ids), -1)
        self.same_label = same_label
        windows = row["windows"]
        count = 1 + max(w["window"] for w in windows)
        self.low, self.high = np.full((2, len(self.ids), count), np.inf)
        self.high *= -1  # no score lies in a window that nobody set
        at = np.searchsorted(self.ids, [w["anchor_id"] for w in windows]), [w["window"] for w in windows]
        self.low[at], self.high[at] = [w["low"] for w in windows], [w["high"] for w in windows]

    def bounds(self, zones: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Per anchor and zone the highest score it can hold, and whether it can hold a score that the anchor looks for."""
        low, high = (np.array([z[c] for z in zones]).reshape(len(zones), -1).T for c in ("low", "high"))
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most, least = up @ high + down @ low, up @ low + down @ high
        low_label, high_label = (np.array([z[c] for z in zones]) for c in ("low_label", "high_label"))
        own = self.labels[:, None]
        reached = (low_label <= own) & (own <= high_label) if self.same_label else (low_label != own) | (high_label != own)
        hit = np.zeros_like(reached)
        for low, high in zip(self.low.T, self.high.T):
            hit |= (most >= low[:, None]) & (least <= high[:, None])
        return most, reached & hit

    def best(self, block: dict, count: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Anchor, window, row and score of the first ``count`` rows of ``block`` in each window, equal scores by id."""
        chosen = np.flatnonzero(self.bounds([block])[1][:, 0])
        ids, labels = np.array(block["ids"]), np.array(block["labels"])
        scores = self.vectors[chosen] @ np.array(block["values"]).reshape(len(ids), -1).T
        fits = ((self.labels[chosen, None] == labels) == self.same_label) & (self.ids[chosen, None] != ids)
        for window in range(self.low.shape[1]):
            inside = fits & (scores >= self.low[chosen, window, None]) & (scores <= self.high[chosen, window, None])
            row, column = largest(scores, inside, count)
            yield self.ids[chosen[row]], np.full(len(row), window, np.int32), ids[column], scores[row, column]


def largest(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` largest allowed scores of each row, equal ones from the left."""
    if scores.shape[1] > count:
        masked = np.where(allowed, scores, -np.inf)
        allowed = allowed & (scores >= np.partition(masked, -count, axis=1)[:, -count, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


class BlockSearch:
    """Searches of ``groups`` of anchors in ``blocks``, both tables of the form ``BLOCK``."""

    def __init__(self, groups: DataFrame, blocks: DataFrame):
        self.groups = groups.withColumnRenamed("block", "group")
        self.blocks, n_blocks = blocks, blocks.count()
        self.buckets, self.chunks = -(-n_blocks // TASK_BLOCKS), -(-n_blocks // TASK_ZONES)

    def first_in_windows(self, windows: DataFrame, same_label: bool, count: int) -> DataFrame:
        """The ``count`` highest scores in each of ``windows`` (``group, anchor_id, window, low, high``), as ``FOUND`` with a ``rank``.

        Candidates have the anchor's label, or any other if not ``same_label``.
        """
        keys = ["group", "anchor_id", "window"]
        early = self._read(windows, same_label, count, first_pass=True)
        reached = early.groupBy(*keys).agg(F.min("score").alias("reached"), F.count("*").alias("rows")).where(F.col("rows") == count)
        raised = windows.join(reached, keys, "left").select(*keys, F.greatest("low", "reached").alias("low"), "high")
        return self._read(raised, same_label, count, first_pass=False)

    def _read(self, windows: DataFrame, same_label: bool, count: int, first_pass: bool) -> DataFrame:
        looking = windows.groupBy("group").agg(F.collect_list(F.struct("anchor_id", "window", "low", "high")).alias("windows"))
        searches = self.groups.select("group", "ids", "labels", "values").join(looking, "group").checkpoint()
        wanted = self._choose(searches, same_label, first_pass).withColumn("bucket", F.pmod(F.xxhash64("block"), F.lit(self.buckets))).checkpoint()
        compared = wanted.join(self.blocks, "block")
        tasks = wanted.select("group", "bucket").distinct().join(searches, "group").withColumnsRenamed({"group": "search", "bucket": "part"})

        def read(searches: pa.Table, blocks: pa.Table) -> pa.Table:
            row = searches.to_pylist()[0]
            anchors = Anchors(row, same_label)
            parts = [part for i in range(len(blocks)) for part in anchors.best(blocks[i:i + 1].to_pylist()[0], count)]
            anchor, window, found, score = (np.concatenate(c) for c in zip(*parts))
            order = np.lexsort((found, -score, window, anchor))
            search = anchor[order] * anchors.low.shape[1] + window[order]
            new = np.flatnonzero(np.diff(search, prepend=search[:1] - 1))
            kept = order[np.arange(len(order)) - np.repeat(new, np.diff(new, append=len(order))) < count]
            return pa.table({"group": np.full(len(kept), row["search"]), "anchor_id": anchor[kept], "window": window[kept],
                             "vec_id": found[kept], "score": score[kept]})

        found = tasks.groupBy("search", "part").cogroup(compared.groupBy("group", "bucket")).applyInArrow(read, FOUND)
        place = Window.partitionBy("group", "anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= count).checkpoint()

    def _choose(self, searches: DataFrame, same_label: bool, first_pass: bool) -> DataFrame:
        """``group, block``: the blocks that some anchor of the group must read."""
        zone = F.struct("block", "low", "high", "low_label", "high_label")
        chunks = self.blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(self.chunks)).alias("chunk")).agg(F.collect_list(zone).alias("zones"))

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    row = batch.slice(i, 1).to_pylist()[0]
                    most, reached = Anchors(row, same_label).bounds(row["zones"])
                    if first_pass:
                        reached = largest_columns(most, reached, FIRST_BLOCKS)
                    blocks = np.array([z["block"] for z in row["zones"]])[reached.any(0)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(blocks), row["group"])), pa.array(blocks)], ["group", "block"])

        every = searches.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(self.chunks - 1))))
        return every.join(chunks, "chunk").drop("chunk").mapInArrow(choose, "group bigint, block bigint")


def largest_columns(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """``allowed`` with no more than the ``count`` largest scores of each row left."""
    kept = np.zeros_like(allowed)
    kept[largest(scores, allowed, count)] = True
    return kept


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: int = 256, vec_id: str = "vec_id", label: str = "label", embedding: str = "embedding") -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest rows of other labels that score slightly less.

    ``anchors`` is a condition on the columns of ``vectors``. Components are
    taken as ``floor(scale * x)``, and scores are inner products of these, exact
    below 2**53. Positives are the first ``positives`` rows with the anchor's
    label; negatives score between ``least_percent`` per cent of the positive
    and the positive itself. Higher scores come first, equal ones by smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows without id, label or vector, or with a null or
    non-finite component, take no part. Shorter vectors count as followed by
    zeros. Of rows with one id, the first by label and values counts. Other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = new_checkpoint_path(spark, "negatives")
    rows = along_curve(usable_rows(vectors, anchors, scale, vec_id, label, embedding).checkpoint())
    in_blocks(rows, BLOCK_ROWS).write.parquet(f"{folder}/blocks")
    in_blocks(rows.where("is_anchor"), GROUP_ROWS).write.parquet(f"{folder}/anchors")
    blocks, groups = (spark.read.schema(BLOCK).parquet(f"{folder}/{name}") for name in ("blocks", "anchors"))
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if groups.isEmpty():
        return spark.createDataFrame([], result)
    search = BlockSearch(groups, blocks)
    any_score = search.groups.select("group", F.explode("ids").alias("anchor_id"), F.lit(0).alias("window"),
                                     F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    near = search.first_in_windows(any_score, True, positives).select(
        "group", "anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").cast("bigint").alias("positive_score"))
    # Below a negative score there is no room between a share of it and itself.
    least = F.floor((F.col("positive_score") * least_percent + 99) / 100)
    below = near.where("positive_score >= 0").select("group", "anchor_id", "window", least.cast("double").alias("low"), F.col("positive_score").cast("double").alias("high"))
    found = search.first_in_windows(below, False, negatives)
    return found.join(near, ["group", "anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").cast("bigint").alias("negative_score"))
