"""How many searchers popular terms share, from one theta sketch per term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.plans.volume import volume_buckets
from searchlens.session import checkpoint_root

# Sketches keep up to 2**14 entries: exact below that, and then with a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
# Terms that meet in one task.
BLOCK_TERMS = 64


def term_audience_overlap(base: DataFrame, cfg: SearchConfig = DEFAULT, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Approximate devices that searched each and both of every two head terms.

    Returns ``term_a, term_b, devices_a, devices_b, shared_devices`` with
    ``term_a`` before ``term_b``. A sketch has a bounded size however many
    devices it stands for, and every two sketches of the head terms meet once.
    """
    checkpoint_root(base.sparkSession)
    head = volume_buckets(base, cfg).where((F.col("volume_bucket") == "head") & F.col("search_term").isNotNull()).select("search_term")
    sketches = base.join(head, "search_term").groupBy("search_term").agg(F.theta_sketch_agg("device_id", log_size).alias("sketch")).checkpoint()
    blocks = -(-sketches.count() // BLOCK_TERMS)
    if not blocks:
        blocks = 1
    dealt = sketches.withColumn("block", F.pmod(F.xxhash64("search_term"), F.lit(blocks)))
    meeting = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "search_term", "sketch")
    a, b = meeting.alias("a"), meeting.alias("b")
    across = (F.col("a.one") == F.col("a.two")) | (F.col("a.block") != F.col("b.block"))
    pairs = a.join(b, (F.col("a.one") == F.col("b.one")) & (F.col("a.two") == F.col("b.two")) & across & (F.col("a.search_term") < F.col("b.search_term")))
    return pairs.select(
        F.col("a.search_term").alias("term_a"), F.col("b.search_term").alias("term_b"),
        F.theta_sketch_estimate("a.sketch").alias("devices_a"), F.theta_sketch_estimate("b.sketch").alias("devices_b"),
        F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch")).alias("shared_devices"))
