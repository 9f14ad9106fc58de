"""Term-level analytics over the cleaned search log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.columns import (
    event_day, is_flag_set, is_zero_result, normalize_term, resolve_term, safe_ratio, week_start,
)
from searchlens.functions.columns import STORE_SEARCH
from searchlens.operators.components import connected_components
from searchlens.operators.counting import combine_on_keys, distinct_count, distinct_id_counts, summed
from searchlens.operators.items import ItemMeasures
from searchlens.operators.ranking import top_n, top_n_per_group
from searchlens.operators.session_order import previous_value


def _day(df: DataFrame) -> DataFrame:
    return df.withColumn("dte", event_day(F.col("search_event_start_timestamp")))


def _with_share(hist: DataFrame, count_col: str) -> DataFrame:
    """Share of each histogram row in the total, which is read first as one scalar."""
    total = hist.agg(F.sum(count_col)).first()[0] or 0
    return hist.withColumn("share", F.col(count_col).cast("double") / F.lit(float(total)))


def term_variants(kept: DataFrame) -> DataFrame:
    """Raw spellings that collapse into one normalized term, with the most common one."""
    raw = resolve_term(F.col("parent_term"), F.col("search_query"), F.col("search_term"))
    per_spelling = (kept.select(raw.alias("r")).where(F.col("r").isNotNull())
                    .groupBy("r").agg(F.count("*").alias("n"))
                    .withColumn("search_term", normalize_term(F.col("r"))))
    per_term = per_spelling.groupBy("search_term").agg(
        F.count("*").alias("variants"),
        F.sum("n").cast("long").alias("rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("r").alias("r")))["r"].alias("top_variant"))
    return per_term.where(F.col("variants") >= 2)


def term_variant_clusters(kept: DataFrame) -> DataFrame:
    """Normalized terms linked by typed queries and narrowing parents, as clusters."""
    forms = [normalize_term(F.col(c)) for c in ("parent_term", "search_query", "search_term")]
    rows = kept.select(*[f.alias(n) for f, n in zip(forms, ("p", "q", "t"))])
    valid = {n: F.when(F.col(n) != "", F.col(n)) for n in ("p", "q", "t")}
    rows = rows.select(*[v.alias(n) for n, v in valid.items()])
    nodes = (rows.select(F.col("p").alias("node"))
             .unionByName(rows.select(F.col("q").alias("node")))
             .unionByName(rows.select(F.col("t").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    pairs = [("p", "q"), ("p", "t"), ("q", "t")]
    edges = None
    for a, b in pairs:
        e = rows.select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")).where(
            F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        edges = e if edges is None else edges.unionByName(e)
    labels = connected_components(nodes, edges.distinct())
    sizes = labels.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("term"), F.col("component").alias("cluster"), "cluster_size")


NARROWING = ItemMeasures(counts=("searches", "devices"), primary="searches")


def parent_term_narrowing(kept: DataFrame) -> DataFrame:
    """Narrower raw terms searched under each broader parent term."""
    rows = kept.where(F.col("parent_term").isNotNull() & F.col("search_term").isNotNull()).select(
        normalize_term(F.col("parent_term")).alias("parent"),
        normalize_term(F.col("search_term")).alias("child"),
        F.concat(F.col("session_id"), F.col("search_term"), F.col("device_id")).alias("search_id"),
        "device_id")
    keys = ["parent", "child"]
    items = NARROWING.explode(rows, keys, {"searches": F.col("search_id"), "devices": F.col("device_id")})
    return NARROWING.measure(items, keys)


def reformulation_pairs(base: DataFrame) -> DataFrame:
    """Counts of one term followed directly by a different term within a session.

    Rows that repeat a (session, time, term) sit next to each other in the
    session's order and never form a transition, so they are collapsed first;
    the previous term then comes from windows over one hour of a session each,
    so a very long session spreads over many tasks.
    """
    rows = (base.where(F.col("session_id").isNotNull() & F.col("device_id").isNotNull()
                       & F.col("search_term").isNotNull())
            .select("session_id", "device_id", "search_event_start_timestamp", "search_term").distinct())
    steps = previous_value(rows, ["session_id", "device_id"], "search_event_start_timestamp", "search_term",
                           "search_term", "from_term")
    moves = steps.where(F.col("from_term").isNotNull() & (F.col("from_term") != F.col("search_term")))
    return moves.groupBy("from_term", F.col("search_term").alias("to_term")).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("session_id", "device_id").alias("sessions"))


def session_depth(base: DataFrame) -> DataFrame:
    """How many distinct terms a search session contains."""
    sessions = base.where(F.col("session_id").isNotNull() & F.col("device_id").isNotNull()).groupBy(
        "session_id", "device_id").agg(F.count_distinct("search_term").alias("depth"))
    hist = sessions.groupBy("depth").agg(F.count("*").alias("sessions"))
    return _with_share(hist, "sessions").select(F.col("depth").cast("long"), "sessions", "share")


def term_sessions_daily(base: DataFrame) -> DataFrame:
    return distinct_id_counts(_day(base).where(F.col("search_term").isNotNull()), ["dte", "search_term"], "search_id")


def term_rank_daily(base: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_n_per_group(term_sessions_daily(base), ["dte"],
                             [F.col("search_sessions").desc(), F.col("search_term").asc()], n,
                             tiebreak_col="search_term")
    return ranked.select("dte", F.col("rank").cast("int"), "search_term", "search_sessions")


def new_terms_daily(base: DataFrame) -> DataFrame:
    rows = _day(base).where(F.col("search_term").isNotNull()).select("search_term", "dte", "search_id")
    first = rows.groupBy("search_term").agg(F.min("dte").alias("dte"))
    on_first = rows.join(first, ["search_term", "dte"], "inner")
    return combine_on_keys(["dte"], [
        first.groupBy("dte").agg(F.count("*").alias("new_terms")),
        distinct_count(on_first, ["dte"], F.col("search_id"), "new_term_sessions"),
    ], {"new_terms": summed("new_terms"), "new_term_sessions": summed("new_term_sessions")})


def term_trend_weekly(base: DataFrame) -> DataFrame:
    rows = base.withColumn("week_start", week_start(event_day(F.col("search_event_start_timestamp"))))
    weekly = distinct_id_counts(rows, ["week_start", "search_term"], "search_id")
    prev = weekly.select(F.date_add("week_start", 7).alias("_w"), F.col("search_term").alias("_t"),
                         F.col("search_sessions").alias("_prev"))
    joined = weekly.join(prev, (F.col("week_start") == F.col("_w")) & F.col("search_term").eqNullSafe(F.col("_t")), "left")
    p = F.coalesce(F.col("_prev"), F.lit(0)).cast("long")
    return joined.select("week_start", "search_term", "search_sessions", p.alias("prev_sessions"),
                         F.when(p != 0, (F.col("search_sessions") - p).cast("double") / p).alias("growth"))


def emerging_terms(base: DataFrame, last_day: date = date(2024, 1, 31), n: int = 20, min_recent: int = 20) -> DataFrame:
    """Terms whose last-week sessions most exceed their weekly average of the four weeks before."""
    recent_from = last_day - timedelta(days=6)
    base_from = recent_from - timedelta(days=28)
    rows = _day(base).where(F.col("search_term").isNotNull() & F.col("dte").between(base_from, last_day))
    recent = F.col("dte") >= F.lit(recent_from)
    counts = distinct_id_counts(rows, ["search_term"], "search_id", {
        "recent_sessions": recent, "baseline_sessions": ~recent}, total_name=None)
    cand = counts.where(F.col("recent_sessions") >= min_recent).withColumn(
        "lift", (F.col("recent_sessions") + 1).cast("double") / (F.col("baseline_sessions").cast("double") / 4 + 1))
    ranked = top_n(cand, [F.col("lift").desc(), F.col("search_term").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "search_term", "recent_sessions", "baseline_sessions", "lift")


def top_zero_result_terms(base: DataFrame, n: int = 100) -> DataFrame:
    counts = distinct_id_counts(base.where(F.col("search_term").isNotNull()), ["search_term"], "search_id",
                                {"zero_result_sessions": is_zero_result(F.col("num_store_results"))})
    ranked = top_n(counts.where(F.col("zero_result_sessions") >= 1),
                   [F.col("zero_result_sessions").desc(), F.col("search_term").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "search_term", "zero_result_sessions", "search_sessions",
                         safe_ratio(F.col("zero_result_sessions"), F.col("search_sessions")).alias("zero_result_rate"))


def zero_result_terms_by_district(base: DataFrame, n: int = 10) -> DataFrame:
    rows = base.where((F.col("search_type") == STORE_SEARCH) & F.col("search_term").isNotNull()
                      & is_zero_result(F.col("num_store_results")))
    counts = distinct_id_counts(rows, ["district_name", "search_term"], "search_id", total_name="null_sessions")
    ranked = top_n_per_group(counts.where(F.col("null_sessions") >= 1), ["district_name"],
                             [F.col("null_sessions").desc(), F.col("search_term").asc()], n,
                             tiebreak_col="search_term")
    return ranked.select("district_name", F.col("rank").cast("int"), "search_term", "null_sessions")


def _clicked_positions(base: DataFrame) -> DataFrame:
    return base.where(is_flag_set(F.col("is_search_clicked")) & F.col("search_id").isNotNull()
                      & (F.col("first_clicked_position") >= 0))


def mean_click_position(base: DataFrame) -> DataFrame:
    """Mean first-click position per term, each clicked search counted once at the smallest position of all its rows."""
    term = F.struct("search_term")  # a struct, since collect_set leaves out NULL terms
    per_id = _clicked_positions(base).groupBy("search_id").agg(
        F.min("first_clicked_position").alias("p"), F.collect_set(term).alias("terms")).select(
        "search_id", "p", F.inline("terms"))
    return per_id.groupBy("search_term").agg(F.count("*").alias("clicked_sessions"),
                                             F.avg(F.col("p").cast("double")).alias("mean_click_position"))


def click_position_histogram(base: DataFrame) -> DataFrame:
    per_id = _clicked_positions(base).groupBy("search_id").agg(F.min("first_clicked_position").alias("position"))
    hist = per_id.groupBy("position").agg(F.count("*").alias("clicked_sessions"))
    return _with_share(hist, "clicked_sessions").select(F.col("position").cast("int"), "clicked_sessions", "share")


def device_search_frequency(base: DataFrame) -> DataFrame:
    days = _day(base).where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count_distinct("dte").alias("active_days"))
    hist = days.groupBy("active_days").agg(F.count("*").alias("devices"))
    return _with_share(hist, "devices").select(F.col("active_days").cast("long"), "devices", "share")


def searcher_retention(base: DataFrame, first_day: date = date(2023, 11, 1), last_day: date = date(2024, 1, 31),
                       max_offset: int = 12) -> DataFrame:
    """Weekly cohorts of first-time searching devices and their return in later weeks."""
    rows = _day(base).where(F.col("device_id").isNotNull() & F.col("dte").between(first_day, last_day))
    weeks = rows.select("device_id", week_start(F.col("dte")).alias("week")).distinct()
    cohort = weeks.groupBy("device_id").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohort, "device_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "device_id")
    counts = active.where(F.col("week_offset") <= max_offset).groupBy("cohort_week", "week_offset").agg(
        F.count("*").alias("devices"))
    grid = (cohort.select("cohort_week").distinct()
            .select("cohort_week", F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("week_offset"))
            .where(F.date_add("cohort_week", F.col("week_offset") * 7) <= F.lit(last_day)))
    full = grid.join(counts, ["cohort_week", "week_offset"], "left").withColumn(
        "devices", F.coalesce(F.col("devices"), F.lit(0)).cast("long"))
    size = Window.partitionBy("cohort_week")
    full = full.withColumn("cohort_size", F.max(F.when(F.col("week_offset") == 0, F.col("devices"))).over(size))
    return full.select("cohort_week", "week_offset", "cohort_size", "devices",
                       (F.col("devices").cast("double") / F.col("cohort_size")).alias("share"))


# Reference SQL (DuckDB) of the term analytics. Bodies that read ``search_base``
# or ``kept`` need that CTE in front of them.
_DAY = "CAST(search_event_start_timestamp AS DATE)"


def _duck_norm(expr: str) -> str:
    from searchlens.plans.search_base import duck_normalize

    return duck_normalize(expr)


TERM_VARIANTS_BODY = f"""SELECT search_term, count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows,
  first(r ORDER BY n DESC, r) AS top_variant
FROM (SELECT {_duck_norm("r")} AS search_term, r, n
      FROM (SELECT coalesce(parent_term, search_query, search_term) AS r, count(*) AS n FROM kept
            WHERE coalesce(parent_term, search_query, search_term) IS NOT NULL GROUP BY 1))
GROUP BY search_term HAVING count(*) >= 2"""

PARENT_TERM_NARROWING_BODY = f"""SELECT {_duck_norm("parent_term")} AS parent, {_duck_norm("search_term")} AS child,
  count(DISTINCT session_id || search_term || device_id) AS searches, count(DISTINCT device_id) AS devices
FROM kept WHERE parent_term IS NOT NULL AND search_term IS NOT NULL GROUP BY ALL"""

REFORMULATION_PAIRS_BODY = """SELECT from_term, to_term, count(*) AS transitions,
  count(DISTINCT (session_id, device_id)) AS sessions
FROM (SELECT session_id, device_id, search_term AS to_term,
        lag(search_term) OVER (PARTITION BY session_id, device_id
                               ORDER BY search_event_start_timestamp, search_term) AS from_term
      FROM search_base WHERE session_id IS NOT NULL AND device_id IS NOT NULL AND search_term IS NOT NULL)
WHERE from_term IS NOT NULL AND from_term <> to_term GROUP BY ALL"""

SESSION_DEPTH_BODY = """SELECT CAST(depth AS BIGINT) AS depth, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT session_id, device_id, count(DISTINCT search_term) AS depth FROM search_base
      WHERE session_id IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL)
GROUP BY depth"""

TERM_RANK_DAILY_BODY = f"""SELECT * FROM (
  SELECT dte, CAST(row_number() OVER (PARTITION BY dte ORDER BY search_sessions DESC, search_term) AS INTEGER) AS rank,
         search_term, search_sessions
  FROM (SELECT {_DAY} AS dte, search_term, count(DISTINCT search_id) AS search_sessions FROM search_base
        WHERE search_term IS NOT NULL GROUP BY ALL)) WHERE rank <= 10"""

NEW_TERMS_DAILY_BODY = f"""SELECT f.dte, count(DISTINCT f.search_term) AS new_terms, count(DISTINCT r.search_id) AS new_term_sessions
FROM (SELECT search_term, min({_DAY}) AS dte FROM search_base WHERE search_term IS NOT NULL GROUP BY 1) f
JOIN (SELECT search_term, {_DAY} AS dte, search_id FROM search_base WHERE search_term IS NOT NULL) r
  ON r.search_term = f.search_term AND r.dte = f.dte
GROUP BY f.dte"""

TERM_TREND_WEEKLY_BODY = f"""SELECT a.week_start, a.search_term, a.search_sessions, coalesce(b.search_sessions, 0) AS prev_sessions,
  CASE WHEN coalesce(b.search_sessions, 0) <> 0 THEN (a.search_sessions - b.search_sessions) / b.search_sessions END AS growth
FROM (SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, search_term, count(DISTINCT search_id) AS search_sessions
      FROM search_base GROUP BY ALL) a
LEFT JOIN (SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, search_term, count(DISTINCT search_id) AS search_sessions
      FROM search_base GROUP BY ALL) b
  ON b.week_start + 7 = a.week_start AND b.search_term IS NOT DISTINCT FROM a.search_term"""

EMERGING_TERMS_BODY = f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY lift DESC, search_term) AS INTEGER) AS rank, search_term,
         recent_sessions, baseline_sessions, lift
  FROM (SELECT *, (recent_sessions + 1) / (baseline_sessions / 4 + 1) AS lift FROM (
          SELECT search_term,
            count(DISTINCT CASE WHEN {_DAY} BETWEEN DATE '2024-01-25' AND DATE '2024-01-31' THEN search_id END) AS recent_sessions,
            count(DISTINCT CASE WHEN {_DAY} BETWEEN DATE '2023-12-28' AND DATE '2024-01-24' THEN search_id END) AS baseline_sessions
          FROM search_base WHERE search_term IS NOT NULL GROUP BY 1)
        WHERE recent_sessions >= 20)) WHERE rank <= 20"""

TOP_ZERO_RESULT_TERMS_BODY = """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY zero_result_sessions DESC, search_term) AS INTEGER) AS rank, search_term,
         zero_result_sessions, search_sessions,
         CASE WHEN search_sessions > 0 THEN zero_result_sessions / search_sessions END AS zero_result_rate
  FROM (SELECT search_term,
          count(DISTINCT CASE WHEN coalesce(num_store_results, 0) = 0 THEN search_id END) AS zero_result_sessions,
          count(DISTINCT search_id) AS search_sessions
        FROM search_base WHERE search_term IS NOT NULL GROUP BY 1)
  WHERE zero_result_sessions >= 1) WHERE rank <= 100"""

ZERO_RESULT_TERMS_BY_DISTRICT_BODY = """SELECT * FROM (
  SELECT district_name,
         CAST(row_number() OVER (PARTITION BY district_name ORDER BY null_sessions DESC, search_term) AS INTEGER) AS rank,
         search_term, null_sessions
  FROM (SELECT district_name, search_term, count(DISTINCT search_id) AS null_sessions FROM search_base
        WHERE search_type = 'store_search' AND search_term IS NOT NULL AND coalesce(num_store_results, 0) = 0
        GROUP BY ALL)
  WHERE null_sessions >= 1) WHERE rank <= 10"""

_CLICKED_IDS = """FROM search_base WHERE is_search_clicked = 1 AND search_id IS NOT NULL AND first_clicked_position >= 0"""

MEAN_CLICK_POSITION_BODY = f"""SELECT search_term, count(*) AS clicked_sessions, avg(p) AS mean_click_position
FROM (SELECT DISTINCT search_term, search_id, min(first_clicked_position) OVER (PARTITION BY search_id) AS p
      {_CLICKED_IDS}) GROUP BY 1"""

CLICK_POSITION_HISTOGRAM_BODY = f"""SELECT CAST(position AS INTEGER) AS position, count(*) AS clicked_sessions,
  count(*) / sum(count(*)) OVER () AS share
FROM (SELECT search_id, min(first_clicked_position) AS position {_CLICKED_IDS} GROUP BY 1) GROUP BY 1"""

DEVICE_SEARCH_FREQUENCY_BODY = f"""SELECT CAST(active_days AS BIGINT) AS active_days, count(*) AS devices,
  count(*) / sum(count(*)) OVER () AS share
FROM (SELECT device_id, count(DISTINCT {_DAY}) AS active_days FROM search_base WHERE device_id IS NOT NULL GROUP BY 1)
GROUP BY 1"""

SEARCHER_RETENTION_BODY = f"""WITH r AS (
  SELECT DISTINCT device_id, CAST(date_trunc('week', {_DAY}) AS DATE) AS week FROM search_base
  WHERE device_id IS NOT NULL AND {_DAY} BETWEEN DATE '2023-11-01' AND DATE '2024-01-31'
), c AS (SELECT device_id, min(week) AS cohort_week FROM r GROUP BY 1
), sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1
), grid AS (SELECT s.cohort_week, CAST(o.week_offset AS INTEGER) AS week_offset, s.cohort_size
  FROM sizes s CROSS JOIN range(0, 13) AS o(week_offset)
  WHERE s.cohort_week + 7 * CAST(o.week_offset AS INTEGER) <= DATE '2024-01-31'
), active AS (SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, r.week) / 7 AS INTEGER) AS week_offset,
    count(*) AS devices FROM r JOIN c USING (device_id) GROUP BY ALL)
SELECT g.cohort_week, g.week_offset, g.cohort_size, coalesce(a.devices, 0) AS devices,
  coalesce(a.devices, 0) / g.cohort_size AS share
FROM grid g LEFT JOIN active a ON a.cohort_week = g.cohort_week AND a.week_offset = g.week_offset"""
