"""Column expressions of the search builds, all JVM-side built-ins."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical search type of a core search, and the suggestion type that marks a cuisine filter.
CORE_SEARCH, STORE_SEARCH, CUISINE_FILTER = "core_search", "store_search", "cuisine_filter"


def resolve_term(parent: Column, query: Column, term: Column) -> Column:
    """First non-NULL of parent term, typed query and raw term; '' counts as a value."""
    return F.coalesce(parent, query, term)


def normalize_term(col: Column) -> Column:
    """Strip outer U+0020 spaces (tabs and other spaces stay), then lower-case.

    Spark's ``trim`` removes only the ASCII space, and ``lower`` applies
    locale-independent Unicode rules (``İ`` becomes ``i`` plus a combining dot).
    """
    return F.lower(F.trim(col))


def composite_key(*cols: Column) -> Column:
    """Concatenate without separator; NULL if any part is NULL."""
    return F.concat(*[c.cast("string") for c in cols])


def canonical_search_type(search_type: Column, suggestion_type: Column) -> Column:
    """``core_search`` becomes ``store_search``; a cuisine-filter suggestion becomes ``cuisine_filter``."""
    return (F.when(search_type == CORE_SEARCH, F.lit(STORE_SEARCH))
            .when(suggestion_type == CUISINE_FILTER, F.lit(CUISINE_FILTER))
            .otherwise(search_type))


def is_zero_result(n: Column) -> Column:
    """True when a search returned no result: a count of 0 or NULL."""
    return F.coalesce(n, F.lit(0)) == 0


def is_flag_set(flag: Column) -> Column:
    """True only for 1; NULL is not set."""
    return F.coalesce(flag == 1, F.lit(False))


def event_day(ts: Column) -> Column:
    return ts.cast("date")


def local_time(ts: Column, zone: str) -> Column:
    """Zoneless UTC wall clock shifted to ``zone``, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def local_day(ts: Column, zone: str) -> Column:
    return local_time(ts, zone).cast("date")


def week_start(day: Column) -> Column:
    """Monday of the week holding ``day``."""
    return F.date_trunc("week", day).cast("date")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def json_text(payload: Column, key: str) -> Column:
    """Text of a top-level key of a JSON object; NULL when absent, JSON null or invalid."""
    # The reader of single keys forgives broken texts. A valid one is the first of two objects in this list, and nothing else.
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit(",{}]")), "array<map<string,string>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(listed) == 2) & payload.rlike("[}][ \\t\\r\\n]*$"), F.get_json_object(payload, f"$.{key}"))


def cents_to_amount(cents: Column, precision: int = 18) -> Column:
    """Cents to currency, exact to the cent."""
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def decimal_fraction(cut: Decimal) -> tuple[int, int]:
    """A decimal cut as an exact integer ratio (0.57 -> 57/100)."""
    num, den = Decimal(cut).as_integer_ratio()
    return num, den


def at_most_share(part: Column, total: Column, cut: Decimal) -> Column:
    """``part <= cut * total`` in exact integer arithmetic, free of float rounding."""
    num, den = decimal_fraction(cut)
    return part.cast("decimal(38,0)") * F.lit(den) <= total.cast("decimal(38,0)") * F.lit(num)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
