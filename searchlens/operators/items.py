"""Many distinct measures of one group in a single scan and two aggregations.

A dashboard row needs distinct counts of several things (search ids, with
flags; device-days; order keys) and sums of distinct values (click
positions). Each input row is turned into a few typed *items* — (kind,
item text or value, flags) — with NULL items dropped. The first aggregation
deduplicates (group, kind, item), shuffling on the item itself so that a hot
group spreads over many tasks and exact repeats collapse map-side; the
second adds items up per group. This replaces Spark's ``Expand``, which
copies every row once per distinct aggregate, and replaces one scan and join
per measure family with a single one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.operators.counting import APPROX, EXACT


@dataclass(frozen=True)
class ItemMeasures:
    """Names of distinct-count measures, distinct-sum measures, flagged counts, extremes and row counts.

    A row-count measure counts input rows, repeats included; give it any
    non-NULL column (its value is ignored).

    ``flags`` maps a flagged measure to the count measure whose items it
    counts. ``primary`` is the count measure whose rows are kept even when
    their item is NULL, so that every group of the input appears.
    """

    counts: tuple[str, ...]
    sums: tuple[str, ...] = ()
    flags: Mapping[str, str] = field(default_factory=dict)
    primary: str | None = None
    mins: tuple[str, ...] = ()
    maxs: tuple[str, ...] = ()
    rows: tuple[str, ...] = ()

    def kind(self, name: str) -> int:
        return (self.counts + self.sums + self.mins + self.maxs + self.rows).index(name)

    def explode(self, df: DataFrame, keys: Sequence[str], items: Mapping[str, Column],
                conditions: Mapping[str, Column] | None = None) -> DataFrame:
        """Items of ``df`` for the measures in ``items`` (a subset of all measures).

        ``items`` maps a count measure to a text column and a sum, min or max
        measure to a numeric column; ``conditions`` maps flagged measures to
        their test.
        """
        conditions = dict(conditions or {})
        structs = []
        for name, col in items.items():
            # A sum measure may name its items, (id, value): each distinct id's value is added once.
            ident = None
            if isinstance(col, tuple):
                ident, col = col
            if name in self.rows:
                col = F.when(col.isNotNull(), F.lit(None).cast("long"))
            is_count = name in self.counts
            flag_cols = [
                (F.coalesce(conditions[f], F.lit(False)) if f in conditions and self.flags[f] == name else F.lit(False)).alias(f)
                for f in self.flags]
            structs.append(F.struct(
                F.lit(self.kind(name)).alias("kind"),
                (col.cast("string") if is_count else
                 ident.cast("string") if ident is not None else F.lit(None).cast("string")).alias("item"),
                (F.lit(None).cast("long") if is_count else col.cast("long")).alias("value"),
                *flag_cols))
        exploded = df.select(*keys, F.explode(F.array(*structs)).alias("_i")).select(*keys, "_i.*")
        keep = F.col("item").isNotNull() | F.col("value").isNotNull()
        if self.rows:
            keep = keep | F.col("kind").isin([self.kind(n) for n in self.rows])
        if self.primary is not None:
            keep = keep | (F.col("kind") == self.kind(self.primary))
        return exploded.where(keep)

    def measure(self, items: DataFrame | Sequence[DataFrame], keys: Sequence[str], method: str = EXACT,
                rsd: float = 0.05, approx_names: Sequence[str] = ()) -> DataFrame:
        """Per group: every count, flagged count and sum.

        In approximate mode the count measures in ``approx_names`` (and the
        flags over them) are HyperLogLog estimates over the raw items, which
        skips their deduplication shuffle; everything else stays exact.
        """
        if not isinstance(items, DataFrame):
            items = reduce(DataFrame.unionByName, items)
        approx = set(approx_names) if method == APPROX else set()
        approx_kinds = [self.kind(n) for n in approx]
        kind = F.col("kind")
        exact_part = items.where(~kind.isin(approx_kinds)) if approx_kinds else items
        deduped = self.dedupe(exact_part, keys)
        if approx_kinds:
            deduped = deduped.unionByName(items.where(kind.isin(approx_kinds)), allowMissingColumns=True)
        return self.finish(deduped, keys, approx, rsd)

    def dedupe(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        """One row per (group, kind, item, value), its flags OR-ed together."""
        aggs = [F.max(F.col(f)).alias(f) for f in self.flags]
        if self.rows:
            aggs.append(F.count(F.lit(1)).alias("_rows"))
        if not aggs:
            return items.select(*keys, "kind", "item", "value").distinct()
        return items.groupBy(*keys, "kind", "item", "value").agg(*aggs)

    def finish(self, deduped: DataFrame, keys: Sequence[str], approx: set[str] | frozenset = frozenset(),
               rsd: float = 0.05) -> DataFrame:
        """Add deduplicated items up per group."""
        kind = F.col("kind")
        item = F.col("item")
        aggs = []
        for name in self.counts:
            hit = (kind == self.kind(name)) & item.isNotNull()
            aggs.append((F.approx_count_distinct(F.when(hit, item), rsd) if name in approx
                         else F.count(F.when(hit, 1))).alias(name))
        for f, base in self.flags.items():
            hit = (kind == self.kind(base)) & item.isNotNull() & F.col(f)
            aggs.append((F.approx_count_distinct(F.when(hit, item), rsd) if base in approx
                         else F.count(F.when(hit, 1))).alias(f))
        for name in self.sums:
            aggs.append(F.sum(F.when(kind == self.kind(name), F.col("value"))).cast("long").alias(name))
        for name in self.mins:
            aggs.append(F.min(F.when(kind == self.kind(name), F.col("value"))).alias(name))
        for name in self.maxs:
            aggs.append(F.max(F.when(kind == self.kind(name), F.col("value"))).alias(name))
        for name in self.rows:
            aggs.append(F.coalesce(F.sum(F.when(kind == self.kind(name), F.col("_rows"))), F.lit(0)).cast("long").alias(name))
        return deduped.groupBy(*keys).agg(*aggs)
