"""Previous-row values within time-ordered groups, one hour at a time.

A window per group sorts each group inside a single task, so one very long
group (a bot session) becomes one very long task. Here the window covers one
hour of a group, and a second window over one summary row per hour carries
values from hour to hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_hour(df: DataFrame, groups: Sequence[str], time: str) -> tuple[DataFrame, list[str]]:
    keys = [*groups, "_day", "_hour"]
    # Both uses of the rows then read one shuffle.
    return df.withColumn("_day", F.to_date(time)).withColumn("_hour", F.hour(time)).repartition(*keys), keys


def previous_value(df: DataFrame, groups: Sequence[str], time: str, tie: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the ``value`` of the row before in its group's order by ``time`` and ``tie``.

    Group columns and ``time`` must not be NULL.
    """
    rows, keys = _with_hour(df, groups, time)
    # A struct tells a NULL value from a missing row.
    held = F.struct(F.col(value).alias("value"))
    ends = rows.groupBy(*keys).agg(F.max_by(held, F.struct(time, tie)).alias("_end"))
    earlier = ends.select(*keys, F.lag("_end").over(Window.partitionBy(*groups).orderBy("_day", "_hour")).alias("_earlier"))
    inside = rows.withColumn("_before", F.lag(held).over(Window.partitionBy(*keys).orderBy(time, tie)))
    return inside.join(earlier, keys).select(*df.columns, F.coalesce("_before", "_earlier")["value"].alias(out))


def latest_value(df: DataFrame, groups: Sequence[str], time: str, tie: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the last ``value`` that is not NULL up to and including the row, in the order of ``time`` and ``tie``.

    Group columns and ``time`` must not be NULL.
    """
    rows, keys = _with_hour(df, groups, time)
    ends = rows.groupBy(*keys).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(time, tie))).alias("_end"))
    before = Window.partitionBy(*groups).orderBy("_day", "_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ends.select(*keys, F.last("_end", ignorenulls=True).over(before).alias("_earlier"))
    so_far = Window.partitionBy(*keys).orderBy(time, tie).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.withColumn("_latest", F.last(value, ignorenulls=True).over(so_far))
    return inside.join(earlier, keys).select(*df.columns, F.coalesce("_latest", "_earlier").alias(out))
