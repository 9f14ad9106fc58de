"""URL filtering with pattern rules indexed by their rarest literal token.

A filter list can hold many thousand patterns; trying each on every URL is
hopeless. Instead each rule is filed under one literal token that every URL it
fits must contain, the one that is rarest in the URLs at hand. The tokens of a
URL then fetch a few candidate rules, and only those run their expression.

Rules come in two kinds. A host rule fits its host and all subdomains when the
URL's path starts with the rule's path; the longest fitting host rule decides.
Where none fits, pattern rules decide: ``*`` stands for any text and ``^`` for
a character other than a letter or digit, or either end; the longest fitting
pattern wins.

Only built-in column functions run on the data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators.joins import left_join_spread

# Largest rule index sent to every task; a longer one is joined by a shuffle.
BROADCAST_RULES = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``action`` for URLs under ``host`` + ``path``, or whose host and path fit ``pattern``."""

    action: str
    host: str = ""
    path: str = ""
    pattern: str = ""

    @property
    def name(self) -> str:
        return self.pattern or self.host + self.path

    def expression(self) -> str:
        """Regular expression (RE of the JVM) over host and path."""
        if not self.pattern:
            end = "" if self.path else r"(?:/|\z)"
            return r"\A(?:[^/]*[.])?" + _quoted(self.host + self.path) + end
        parts = {"*": r"(?s:.*)", "^": r"(?:\A|\z|[^A-Za-z0-9])"}
        return "".join(parts.get(p) or _quoted(p) for p in re.split(r"([*^])", self.pattern) if p)

    def tokens(self) -> list[str]:
        """Literal tokens that every fitting URL contains whole; an empty one if there is none."""
        text = self.pattern or f"^{self.host}{self.path or '^'}"
        found = re.findall(r"(?<![A-Za-z0-9*])(?=[^*])([A-Za-z0-9]+)(?=[^A-Za-z0-9*])", text)
        return sorted({t.lower() for t in found}) or [""]


# Unwanted content that hosts announce in their names.
DEFAULT_PATTERNS = tuple(
    UrlRule("block", pattern=f"^{words}^")
    for words in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"))
DEFAULT_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
    *DEFAULT_PATTERNS,
)


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9_/ -])", r"\\\1", text)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _with_tokens(locations: DataFrame) -> DataFrame:
    """A row for each location and distinct token, the empty token included."""
    words = F.split(F.translate("location", UPPER, LOWER), "[^a-z0-9]+")
    return locations.select("location", F.explode(F.array_union(words, F.array(F.lit("")))).alias("token"))


def _sized(index: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(index) if rows <= BROADCAST_RULES else index


def rule_index(locations: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """One row per rule, under the token of the rule that the fewest locations contain."""
    spark = locations.sparkSession
    tokens = sorted({t for rule in rules for t in rule.tokens()})
    wanted = _sized(spark.createDataFrame([(t,) for t in tokens], "token string"), len(tokens))
    # At most one count per token of the rule list comes back.
    counts = {r["token"]: r["count"] for r in _with_tokens(locations).join(wanted, "token").groupBy("token").count().collect()}
    rows = [(min(rule.tokens(), key=lambda t: (counts.get(t, 0), -len(t), t)), rule.expression(), rule.name,
             rule.action, not rule.pattern, len(rule.name)) for rule in rules]
    schema = "token string, expression string, name string, action string, is_host boolean, size int"
    return _sized(spark.createDataFrame(rows, schema), len(rows))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES, default: str = "allow",
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict for each row of ``pages``: ``page_id, host, path, rule, verdict``.

    ``rule`` names the host rule that decided; it is null where a pattern rule
    or the default did. A null URL, or one without ``://``, has an empty host
    and path and takes the default. Repeated rows each keep their row; other
    columns are ignored; an empty table gives an empty result. Of two fitting
    rules of one length the one whose name sorts last wins.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parts = parts.withColumn("location", F.concat("host", "path"))
    if not rules:
        return parts.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    locations = parts.where("location != ''").select("location")
    candidates = _with_tokens(locations).join(rule_index(locations, rules), "token")
    best = (candidates.where(F.rlike("location", F.col("expression")))
            .groupBy(F.col("location").alias("judged"))
            .agg(F.max(F.struct("is_host", "size", "name", "action")).alias("best")))
    judged = left_join_spread(parts, best, F.expr("nullif(location, '')"), "judged", ["page_id"])
    return judged.select("page_id", "host", "path", F.when(F.col("best.is_host"), F.col("best.name")).alias("rule"),
                         F.coalesce("best.action", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Block or allow every crawled page by its URL."""
    return judge_urls(spark.read.parquet(f"{input_dir}/pages.parquet"))
