"""Loading the raw search log: repeated rows go, rows with impossible dates are set aside."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.columns import event_day
from searchlens.sources.tables import new_version, publish

# Names under which the clean log and the rows set aside are published.
CLEAN_LOG, QUARANTINE = "search_log", "search_log_quarantine"


def search_log_intake(search_events: DataFrame, target_root: str, first_day: date, run_day: date) -> DataFrame:
    """Write the clean log by day and the quarantined rows with their reason; returns the number of rows per day.

    Of rows equal in every column one stays. Rows dated before ``first_day``
    or after ``run_day`` are quarantined. Both tables are replaced whole, so
    another run on the same log leaves the same rows. Returns ``log_date,
    accepted_rows, quarantined_rows, repeated_rows``.
    """
    spark = search_events.sparkSession
    day = event_day(F.col("search_event_start_timestamp"))
    reason = F.when(day < F.lit(first_day), "too_early").when(day > F.lit(run_day), "in_future")
    accepted = search_events.where(reason.isNull()).distinct().withColumn("log_date", day)
    quarantined = search_events.where(reason.isNotNull()).distinct().withColumn("reason", reason)
    paths = {name: new_version(target_root, name) for name in (CLEAN_LOG, QUARANTINE)}
    # Ranges of days keep the files of a day few; the hash lets several tasks share a large one.
    spread = F.xxhash64("session_id", "search_event_start_timestamp")
    accepted.repartitionByRange("log_date", spread).write.partitionBy("log_date").parquet(paths[CLEAN_LOG])
    quarantined.write.parquet(paths[QUARANTINE])
    for name, path in paths.items():
        publish(spark, name, path)

    def rows_per_day(events: DataFrame, name: str) -> DataFrame:
        return events.groupBy(day.alias("log_date")).agg(F.count("*").alias(name))

    written = {name: spark.read.schema(search_events.schema).parquet(path) for name, path in paths.items()}
    counts = rows_per_day(search_events, "all_rows").unionByName(
        rows_per_day(written[CLEAN_LOG], "accepted_rows"), allowMissingColumns=True).unionByName(
        rows_per_day(written[QUARANTINE], "quarantined_rows"), allowMissingColumns=True)
    sums = counts.groupBy("log_date").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts.columns[1:]))
    return sums.select("log_date", "accepted_rows", "quarantined_rows",
                       (F.col("all_rows") - F.col("accepted_rows") - F.col("quarantined_rows")).alias("repeated_rows"))
