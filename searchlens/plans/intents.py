"""Shopping-intent analytics and checks of the intent score table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import event_day, is_flag_set, safe_ratio
from searchlens.functions.intent import intent_tests, is_item_intent
from searchlens.operators.counting import distinct_id_counts
from searchlens.operators.joins import left_join_spread
from searchlens.plans.dashboard import join_volume_bucket
from searchlens.sources.schemas import SCORE_COLUMNS

MIX_INTENTS = ("item", "rx", "non_rx", "convenience", "grocery", "alcohol", "pet", "other_vertical")
FUNNEL_INTENTS = ("item", "store", "rx", "non_rx", "convenience", "grocery", "alcohol", "pet",
                  "other_vertical", "unscored")


def _join_with_flag(base: DataFrame, intents: DataFrame) -> DataFrame:
    """Search rows paired with every case-insensitively equal intent row; ``_matched`` marks a pair."""
    i = intents.select(F.lower(F.col("search_term")).alias("_intent_term"), F.lit(True).alias("_matched"),
                       *SCORE_COLUMNS)
    joined = left_join_spread(base, i, F.lower(F.col("search_term")), "_intent_term",
                              ["search_id", "search_event_start_timestamp", "device_id"]).drop("_intent_term")
    return joined.withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False)))


def _stack(df: DataFrame, keys: list[str], names: tuple[str, ...], cols: list[str], out: list[str]) -> DataFrame:
    """Unpivot per-intent columns ``{name}{suffix}`` into one row per intent."""
    parts = ", ".join(
        f"'{n}', " + ", ".join(f"`{n}{c}`" for c in cols) for n in names)
    expr = f"stack({len(names)}, {parts}) as (intent, {', '.join(out)})"
    return df.selectExpr(*[f"`{k}`" for k in keys], expr)


def intent_mix_daily(base: DataFrame, intents: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    rows = _join_with_flag(base, intents).where(F.col("_matched")).withColumn(
        "dte", event_day(F.col("search_event_start_timestamp")))
    tests = intent_tests(cfg.item_cut, cfg.intent_cut)
    counts = distinct_id_counts(rows, ["dte"], "search_id", tests, total_name="matched_sessions")
    counts = counts.where(F.col("matched_sessions") >= 1)
    long = _stack(counts, ["dte", "matched_sessions"], MIX_INTENTS, [""], ["intent_sessions"])
    return long.select("dte", "intent", "intent_sessions", "matched_sessions",
                       safe_ratio(F.col("intent_sessions"), F.col("matched_sessions")).alias("share"))


def intent_funnel(base: DataFrame, intents: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Funnel per shopping intent over the live period; every intent is listed."""
    rows = _join_with_flag(base, intents)
    matched = F.col("_matched")
    tests = {n: matched & t for n, t in intent_tests(cfg.item_cut, cfg.intent_cut).items()}
    tests["store"] = matched & ~is_item_intent(F.col("item_score"), cfg.item_cut)
    tests["unscored"] = ~matched
    clicked, converted = is_flag_set(F.col("is_search_clicked")), is_flag_set(F.col("is_search_converted"))
    flags = {}
    for name in FUNNEL_INTENTS:
        flags[f"{name}_s"] = tests[name]
        flags[f"{name}_c"] = tests[name] & clicked
        flags[f"{name}_v"] = tests[name] & converted
    counts = distinct_id_counts(rows, [], "search_id", flags, total_name=None)
    long = _stack(counts, [], FUNNEL_INTENTS, ["_s", "_c", "_v"],
                  ["search_sessions", "clicked_sessions", "converted_sessions"])
    return long.select("intent", "search_sessions", "clicked_sessions", "converted_sessions",
                       safe_ratio(F.col("clicked_sessions"), F.col("search_sessions")).alias("click_rate"),
                       safe_ratio(F.col("converted_sessions"), F.col("search_sessions")).alias("conversion_rate"))


def item_store_share_daily(base: DataFrame, buckets: DataFrame, intents: DataFrame,
                           cfg: SearchConfig = DEFAULT) -> DataFrame:
    rows = _join_with_flag(join_volume_bucket(base, buckets), intents).withColumn(
        "dte", event_day(F.col("search_event_start_timestamp")))
    item = F.col("_matched") & is_item_intent(F.col("item_score"), cfg.item_cut)
    counts = distinct_id_counts(rows, ["dte", "volume_bucket"], "search_id",
                                {"item_sessions": item, "store_sessions": ~item})
    return counts.select("dte", "volume_bucket", "search_sessions", "item_sessions", "store_sessions",
                         safe_ratio(F.col("item_sessions"), F.col("search_sessions")).alias("item_share"))


def intent_coverage_gap(buckets: DataFrame, intents: DataFrame) -> DataFrame:
    """Head, torso and tail terms that no intent row covers (case-insensitive, untrimmed)."""
    covered = intents.select(F.lower(F.col("search_term")).alias("_t")).distinct()
    wanted = buckets.where(F.col("search_term").isNotNull() & F.col("volume_bucket").isin("head", "torso", "tail"))
    gap = wanted.join(covered, F.lower(wanted.search_term) == covered._t, "left_anti")
    return gap.select("search_term", "volume_bucket", "search_sessions")


def intent_case_conflicts(intents: DataFrame, volume: DataFrame) -> DataFrame:
    """Intent terms listed more than once ignoring case, with their live volume."""
    groups = intents.groupBy(F.lower(F.col("search_term")).alias("term")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("search_term").alias("n_spellings"),
        F.count_distinct(F.struct(*SCORE_COLUMNS)).alias("n_score_sets"),
    ).where(F.col("n_rows") >= 2)
    v = volume.select(F.col("search_term").alias("_vt"), "search_sessions")
    joined = groups.join(v, groups.term == v._vt, "left")
    return joined.select("term", "n_rows", "n_spellings", "n_score_sets",
                         F.coalesce(F.col("search_sessions"), F.lit(0)).cast("long").alias("live_sessions"))


def term_intents_quality(intents: DataFrame) -> DataFrame:
    """One row per check of the intent table, passing checks included."""
    term = F.col("search_term")
    checks = []
    for c in SCORE_COLUMNS:
        checks.append((f"null_{c}", F.col(c).isNull()))
        checks.append((f"out_of_range_{c}", F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 1))))
    checks.append(("padded_term", term != F.trim(term)))
    checks.append(("not_lower_case", term != F.lower(term)))
    counts = intents.agg(
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in checks],
        (F.count("*") - F.count_distinct(F.struct(*intents.columns))).alias("repeated_row"),
        (F.count("*") - F.count_distinct(F.lower(term))).alias("repeated_term_ignoring_case"),
    )
    names = [n for n, _ in checks] + ["repeated_row", "repeated_term_ignoring_case"]
    parts = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {parts}) as (check_name, failing_rows)")


# Reference SQL (DuckDB) of the intent analytics; bodies need the search base
# (and, where named, volume bucket) CTEs in front of them.
def _duck_lower(expr: str) -> str:
    from searchlens.plans.search_base import duck_lower

    return duck_lower(expr)


_MATCH = f"{_duck_lower('i.search_term')} = {_duck_lower('s.search_term')}"
_DAY = "CAST(s.search_event_start_timestamp AS DATE)"

INTENT_MIX_DAILY_BODY = f"""SELECT dte, intent, intent_sessions, matched_sessions, intent_sessions / matched_sessions AS share
FROM (SELECT {_DAY} AS dte, count(DISTINCT s.search_id) AS matched_sessions,
  count(DISTINCT CASE WHEN i.item_score > 0.7 THEN s.search_id END) AS item,
  count(DISTINCT CASE WHEN i.rx_score > 0.005 THEN s.search_id END) AS rx,
  count(DISTINCT CASE WHEN 1.0 - i.rx_score >= 0.005 THEN s.search_id END) AS non_rx,
  count(DISTINCT CASE WHEN i.convenience_score >= 0.005 THEN s.search_id END) AS convenience,
  count(DISTINCT CASE WHEN i.grocery_score >= 0.005 THEN s.search_id END) AS grocery,
  count(DISTINCT CASE WHEN i.alcohol_score >= 0.005 THEN s.search_id END) AS alcohol,
  count(DISTINCT CASE WHEN i.pet_score >= 0.005 THEN s.search_id END) AS pet,
  count(DISTINCT CASE WHEN i.other_vertical_score >= 0.005 THEN s.search_id END) AS other_vertical
  FROM search_base s JOIN term_intents i ON {_MATCH} GROUP BY 1)
UNPIVOT (intent_sessions FOR intent IN (item, rx, non_rx, convenience, grocery, alcohol, pet, other_vertical))
WHERE matched_sessions >= 1"""

_INTENT_TESTS = {
    "item": "matched AND item_score > 0.7",
    "store": "matched AND NOT coalesce(item_score > 0.7, false)",
    "rx": "matched AND rx_score > 0.005",
    "non_rx": "matched AND 1.0 - rx_score >= 0.005",
    "convenience": "matched AND convenience_score >= 0.005",
    "grocery": "matched AND grocery_score >= 0.005",
    "alcohol": "matched AND alcohol_score >= 0.005",
    "pet": "matched AND pet_score >= 0.005",
    "other_vertical": "matched AND other_vertical_score >= 0.005",
    "unscored": "NOT matched",
}

INTENT_FUNNEL_BODY = f"""WITH m AS (
  SELECT s.search_id, s.is_search_clicked, s.is_search_converted, i.item_score, i.rx_score, i.convenience_score,
         i.grocery_score, i.alcohol_score, i.pet_score, i.other_vertical_score, i.search_term IS NOT NULL AS matched
  FROM search_base s LEFT JOIN term_intents i ON {_MATCH}
), t AS ({" UNION ALL ".join(f"SELECT '{n}' AS intent, * FROM m WHERE {c}" for n, c in _INTENT_TESTS.items())}
), labels(intent) AS (VALUES {", ".join(f"('{n}')" for n in _INTENT_TESTS)}
), agg AS (SELECT intent, count(DISTINCT search_id) AS search_sessions,
    count(DISTINCT CASE WHEN is_search_clicked = 1 THEN search_id END) AS clicked_sessions,
    count(DISTINCT CASE WHEN is_search_converted = 1 THEN search_id END) AS converted_sessions
  FROM t GROUP BY 1)
SELECT l.intent, coalesce(a.search_sessions, 0) AS search_sessions, coalesce(a.clicked_sessions, 0) AS clicked_sessions,
  coalesce(a.converted_sessions, 0) AS converted_sessions,
  CASE WHEN a.search_sessions > 0 THEN a.clicked_sessions / a.search_sessions END AS click_rate,
  CASE WHEN a.search_sessions > 0 THEN a.converted_sessions / a.search_sessions END AS conversion_rate
FROM labels l LEFT JOIN agg a USING (intent)"""

ITEM_STORE_SHARE_DAILY_BODY = f"""SELECT dte, volume_bucket, search_sessions, item_sessions, store_sessions,
  CASE WHEN search_sessions > 0 THEN item_sessions / search_sessions END AS item_share
FROM (SELECT {_DAY} AS dte, b.volume_bucket, count(DISTINCT s.search_id) AS search_sessions,
  count(DISTINCT CASE WHEN i.item_score > 0.7 THEN s.search_id END) AS item_sessions,
  count(DISTINCT CASE WHEN NOT coalesce(i.item_score > 0.7, false) THEN s.search_id END) AS store_sessions
  FROM search_base s LEFT JOIN volume_buckets b ON b.search_term = s.search_term
  LEFT JOIN term_intents i ON {_MATCH} GROUP BY ALL)"""

INTENT_COVERAGE_GAP_BODY = f"""SELECT search_term, volume_bucket, search_sessions FROM volume_buckets s
WHERE search_term IS NOT NULL AND volume_bucket IN ('head', 'torso', 'tail')
  AND NOT EXISTS (SELECT 1 FROM term_intents i WHERE {_MATCH})"""

_SCORES = "(item_score, rx_score, convenience_score, grocery_score, alcohol_score, pet_score, other_vertical_score)"

INTENT_CASE_CONFLICTS_BODY = f"""SELECT g.term, g.n_rows, g.n_spellings, g.n_score_sets,
  coalesce(v.search_sessions, 0) AS live_sessions
FROM (SELECT {_duck_lower('search_term')} AS term, count(*) AS n_rows, count(DISTINCT search_term) AS n_spellings,
        count(DISTINCT {_SCORES}) AS n_score_sets
      FROM term_intents GROUP BY 1 HAVING count(*) >= 2) g
LEFT JOIN volume_buckets v ON v.search_term = g.term"""

_QUALITY = [(f"null_{c}", f"count(*) FILTER (WHERE {c} IS NULL)") for c in SCORE_COLUMNS] + [
    (f"out_of_range_{c}", f"count(*) FILTER (WHERE {c} < 0 OR {c} > 1)") for c in SCORE_COLUMNS]
_QUALITY = [x for pair in zip(_QUALITY[:7], _QUALITY[7:]) for x in pair] + [
    ("padded_term", "count(*) FILTER (WHERE search_term <> trim(search_term, ' '))"),
    ("not_lower_case", f"count(*) FILTER (WHERE search_term <> {_duck_lower('search_term')})"),
    ("repeated_row", f"count(*) - count(DISTINCT (search_term, {_SCORES[1:-1]}))"),
    ("repeated_term_ignoring_case", f"count(*) - count(DISTINCT {_duck_lower('search_term')})"),
]

TERM_INTENTS_QUALITY_SQL = f"""SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows FROM (
  SELECT {", ".join(f"{expr} AS {name}" for name, expr in _QUALITY)} FROM term_intents)
UNPIVOT (failing_rows FOR check_name IN ({", ".join(n for n, _ in _QUALITY)}))"""
