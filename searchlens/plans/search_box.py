"""What a search box can offer: suggestions while a user types, and better terms for searches that find nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.columns import is_flag_set, is_zero_result
from searchlens.operators.ranking import top_n_per_group
from searchlens.operators.session_order import latest_value, previous_value

SESSION = ["session_id", "device_id"]
LONGEST_PREFIX = 20
SUGGESTIONS = 10


def search_suggestions(base: DataFrame, longest: int = LONGEST_PREFIX, n: int = SUGGESTIONS) -> DataFrame:
    """The ``n`` most searched terms that begin with each prefix of up to ``longest`` characters; ties in code-point order."""
    found = base.where((F.col("search_term") != "") & F.col("search_id").isNotNull())
    terms = found.select("search_term", "search_id").distinct().groupBy("search_term").agg(F.count("*").alias("search_sessions"))
    lengths = F.sequence(F.lit(1), F.least(F.length("search_term"), F.lit(longest)))
    typed = terms.select(F.explode(F.transform(lengths, lambda i: F.substring("search_term", 1, i))).alias("prefix"), "search_term", "search_sessions")
    ranked = top_n_per_group(typed, ["prefix"], [F.desc("search_sessions"), F.asc("search_term")], n, "suggestion_rank", tiebreak_col="search_term")
    return ranked.select("prefix", "suggestion_rank", "search_term", "search_sessions")


def _backwards(time: Column) -> Column:
    """A zoneless time that runs the other way, so that what comes next is what came last."""
    turn = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")
    return turn - (time - turn)


def next_clicked_term(failed: DataFrame, clicks: DataFrame) -> DataFrame:
    """``failed`` with ``rescue``: the first term other than its own that its session clicks on later.

    Both hold ``session_id, device_id, back, search_term``, where ``back`` is
    the time running backwards. Clicks are reduced to one row per time with its
    two smallest terms, since one of them differs from any given term. Times at
    which only one term is clicked may repeat for long, so each also knows the
    next time that offers another one.
    """
    at = [*SESSION, "back"]
    smallest = clicks.groupBy(*at).agg(F.min("search_term").alias("low"))
    times = clicks.join(smallest, at).groupBy(*at, "low").agg(
        F.min(F.when(F.col("search_term") != F.col("low"), F.col("search_term"))).alias("second"))
    times = times.withColumn("terms", F.struct("low", "second"))
    times = previous_value(times, SESSION, "back", "low", "terms", "after")
    repeats = F.col("second").isNull() & F.col("after.second").isNull() & (F.col("low") == F.col("after.low"))
    times = times.select(*at, F.lit(1).alias("tie"), "terms", F.when(F.col("after").isNotNull() & ~repeats, F.col("after")).alias("change"))
    # A failed search comes before the clicks of its own time, which are no later than itself.
    line = failed.withColumn("tie", F.lit(0)).unionByName(times, allowMissingColumns=True)
    line = latest_value(line, SESSION, "back", "tie", "terms", "next")
    line = latest_value(line, SESSION, "back", "tie", "change", "later").where("tie = 0")

    def other_term(terms: str) -> Column:
        return F.when(F.col(f"{terms}.low") != F.col("search_term"), F.col(f"{terms}.low")).otherwise(F.col(f"{terms}.second"))

    return line.select(*failed.columns, F.coalesce(other_term("next"), other_term("later")).alias("rescue"))


def zero_result_rescues(base: DataFrame) -> DataFrame:
    """Per term whose searches found nothing: how many were followed by a click on another term, and the most common one."""
    searches = base.where(F.col("search_id").isNotNull()).withColumn("back", _backwards(F.col("search_event_start_timestamp")))
    failed = searches.where(is_zero_result(F.col("num_store_results"))).select(*SESSION, "back", "search_term", "search_id").distinct()
    clicks = searches.where(is_flag_set(F.col("is_search_clicked"))).select(*SESSION, "back", "search_term").distinct()
    per_id = next_clicked_term(failed, clicks).groupBy("search_term", "search_id", "rescue").agg(F.lit(1).alias("one"))
    totals = per_id.groupBy("search_term", "search_id").agg(F.count("rescue").alias("rescues")).groupBy("search_term").agg(
        F.count("*").alias("null_sessions"), F.count_if(F.col("rescues") > 0).alias("rescued_sessions"))
    best = per_id.where(F.col("rescue").isNotNull()).groupBy("search_term", "rescue").agg(F.count("*").alias("sessions")).groupBy("search_term").agg(
        F.min(F.struct(-F.col("sessions"), "rescue")).alias("best"), F.max("sessions").alias("rescue_sessions"))
    return totals.join(best, "search_term", "left").select(
        "search_term", "null_sessions", "rescued_sessions", F.col("best.rescue").alias("rescue_term"),
        F.coalesce("rescue_sessions", F.lit(0)).cast("long").alias("rescue_sessions"))
