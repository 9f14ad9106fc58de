"""Batches of documents of similar length, padded as little as possible.

Documents in a batch are padded to a common length. The global histogram of
lengths is small, so dynamic programming over it finds the bucket boundaries
with the least padding of all choices. Inside a bucket, documents then fill
batches up to a token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from searchlens.session import checkpoint_root

# Lengths are rounded up to a multiple of 8, and above 512 to one of 64 steps per doubling. That
# bounds the histogram (64 bars per doubling, whatever the data) and suits accelerators.
STEPS = 64
SMALLEST_STEP = 8
# Documents of one bucket are dealt into parts of about this many, so that a bucket with a large
# share of all rows is batched by many tasks. Only the last batch of a part can stay partly filled.
PART_ROWS = 50_000


def token_count(text: Column) -> Column:
    """Words and single punctuation marks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]")), F.lit(0)).cast("long")


def padded_length(length: Column) -> Column:
    """``length`` rounded up to its bar of the histogram."""
    octave = F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double")))
    step = F.greatest(F.lit(float(SMALLEST_STEP)), F.pow(F.lit(2.0), octave) / STEPS)
    return (F.ceil(F.greatest(length, F.lit(1)) / step) * step).cast("long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets over ascending ``lengths`` with the least total padding."""
    n, rows = len(lengths), np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    cost = lengths * rows[1:]  # padded tokens when one bucket takes bars 0..i
    cuts = []
    for _ in range(min(buckets, n) - 1):
        # total[i, j]: bars up to j as they were, j+1..i in a new bucket
        total = np.concatenate([[0.0], cost])[None, :n] + lengths[:, None] * (rows[1:, None] - rows[None, :n])
        total[np.triu_indices(n, 1)] = np.inf
        cuts.append(total.argmin(1))
        cost = total.min(1)
    ends, at = [], n
    for cut in reversed(cuts):
        if at == 0:
            break
        ends.append(int(lengths[at - 1]))
        at = int(cut[at - 1])
    if at:
        ends.append(int(lengths[at - 1]))
    return sorted(ends)


def pack_by_length(docs: DataFrame, length: Column, buckets: int = 16, batch_tokens: int = 65_536,
                   doc_id: str = "doc_id") -> DataFrame:
    """A batch for each document: ``doc_id, n_tokens, bucket_tokens, batch_id``.

    Every document of a batch is padded to ``bucket_tokens``, and a batch holds
    at most ``batch_tokens`` so counted; a document longer than that gets a
    batch of its own. ``batch_id`` names bucket, part and number. Documents
    without text have length 0 and go to the shortest bucket. Repeated rows
    are packed one by one, other columns are ignored, and an empty table gives
    an empty result.
    """
    checkpoint_root(docs.sparkSession)
    # Texts are read once; what is kept are two numbers a document.
    sized = docs.select(F.col(doc_id).alias("doc_id"), length.alias("n_tokens")).withColumn(
        "bar", padded_length(F.col("n_tokens"))).checkpoint()
    histogram = sorted((r["bar"], r["count"]) for r in sized.groupBy("bar").count().collect())
    if not histogram:
        return sized.select("doc_id", "n_tokens", F.col("bar").alias("bucket_tokens"), F.lit("").alias("batch_id"))
    bars, counts = np.array(histogram, dtype=np.int64).T
    ends = best_boundaries(bars, counts, buckets)
    in_bucket = np.bincount(np.searchsorted(ends, bars), weights=counts, minlength=len(ends))
    bucket, parts = F.lit(None), F.lit(None)
    for end, rows in reversed(list(zip(ends, in_bucket))):
        fits = F.col("bar") <= end
        bucket = F.when(fits, end).otherwise(bucket)
        parts = F.when(fits, int(-(-rows // PART_ROWS))).otherwise(parts)
    dealt = sized.select("doc_id", "n_tokens", bucket.cast("long").alias("bucket_tokens"),
                         F.pmod(F.xxhash64("doc_id", "n_tokens"), parts.cast("long")).alias("part"))
    order = Window.partitionBy("bucket_tokens", "part").orderBy("doc_id", "n_tokens")
    capacity = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_tokens")))
    number = F.floor((F.row_number().over(order) - 1) / capacity)
    return dealt.select("doc_id", "n_tokens", "bucket_tokens",
                        F.concat_ws("-", "bucket_tokens", "part", number).alias("batch_id"))


def add_batches(docs: DataFrame, length: Column, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """``docs`` with ``n_tokens, bucket_tokens, batch_id`` for each row, which replace columns of these names.

    Buckets and budget are those of ``pack_by_length``, but batches form among
    the rows that one task reads. So whole documents come with their batch, and
    no text is shuffled; each task may leave one batch per bucket unfilled. The
    number in a ``batch_id`` depends on how the rows are stored, so write the
    result before using it twice.
    """
    added = ["n_tokens", "bucket_tokens", "batch_id"]
    sized = docs.drop(*added).withColumn("n_tokens", length)
    histogram = sorted((r["bar"], r["count"]) for r in sized.groupBy(padded_length(F.col("n_tokens")).alias("bar")).count().collect())
    bars, counts = np.array(histogram, dtype=np.int64).reshape(-1, 2).T
    ends = np.array(best_boundaries(bars, counts, buckets) if histogram else [0], np.int64)
    capacity = np.maximum(1, batch_tokens // np.maximum(ends, 1))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = TaskContext.get().partitionId(), np.zeros(len(ends), np.int64)
        for batch in batches:
            bucket = np.searchsorted(ends, batch["_bar"].to_numpy())
            order = np.argsort(bucket, kind="stable")
            place = np.empty(len(bucket), np.int64)
            place[order] = np.arange(len(bucket)) - np.searchsorted(bucket[order], bucket[order])
            number = (held[bucket] + place) // capacity[bucket]
            held += np.bincount(bucket, minlength=len(ends))
            names = pa.array([f"{end}-{task}-{n}" for end, n in zip(ends[bucket], number)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ends[bucket]), names], [*batch.schema.names[:-1], *added[1:]])

    schema = StructType([*sized.schema.fields, StructField("bucket_tokens", LongType()), StructField("batch_id", StringType())])
    return sized.withColumn("_bar", padded_length(F.col("n_tokens")).cast("long")).mapInArrow(fill, schema)


def document_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Training batches of all documents."""
    return pack_by_length(spark.read.parquet(f"{input_dir}/documents.parquet"), token_count(F.col("text")))
