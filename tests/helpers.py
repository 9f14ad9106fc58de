"""Small input tables built inside tests from a few hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from searchlens.sources.schemas import INPUT_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of input table ``name``; columns a row leaves out are NULL."""
    schema = INPUT_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def search(**kw) -> dict:
    """One kept search row with sensible defaults, overridden by ``kw``."""
    row = {
        "search_term": "pizza", "session_id": "s1", "device_id": "d1", "search_type": "vertical_search",
        "search_event_start_timestamp": dt.datetime(2024, 1, 10, 12, 0), "experience": "main",
        "is_search_clicked": 0, "is_search_converted": 0, "num_results_on_submission": 5,
        "platform": "ios", "district_id": 1,
    }
    row.update(kw)
    return row
