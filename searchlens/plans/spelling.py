"""Misspelled search terms and the far more common terms they most likely stand for.

Every term is filed under itself and under each form that leaves out one of its
characters. Terms one edit apart share such a form, so a join on the forms
finds them without comparing all terms, and the places of the left-out
characters tell which of the terms that meet are really one edit apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.columns import is_zero_result
from searchlens.operators.counting import distinct_id_counts

# A correction has at least this many times the sessions of the misspelling.
TIMES_MORE = 10
LEAST_CHARACTERS = 4


def _digest(text: Column) -> Column:
    """Stands for ``text`` in joins: 16 bytes, however long the text is."""
    return F.unhex(F.md5(text.cast("binary")))


def _forms(terms: DataFrame, prefix: str) -> DataFrame:
    """Each term's forms: ``form``, the place ``at`` of the character left out (0: none), and that character."""
    term, rest = F.col("search_term"), F.length("search_term")
    shorter = F.transform(F.sequence(F.lit(1), rest), lambda i: F.struct(
        _digest(F.concat(F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, rest))).alias("form"), i.alias("at"),
        F.substring(term, i, F.lit(1)).alias("left_out")))
    whole = F.array(F.struct(_digest(term).alias("form"), F.lit(0).alias("at"), F.lit("").alias("left_out")))
    every = F.when(rest > 0, F.concat(whole, shorter)).otherwise(whole)
    return terms.select(_digest(term).alias(f"{prefix}_key"), F.col("search_sessions").alias(f"{prefix}_sessions"), F.explode(every).alias("f")).select(
        f"{prefix}_key", f"{prefix}_sessions", F.col("f.form").alias("form"), F.col("f.at").alias(f"{prefix}_at"), F.col("f.left_out").alias(f"{prefix}_left_out"))


def one_edit_apart() -> Column:
    """Whether two different terms that share a form are one inserted, removed or replaced character, or one swap, apart."""
    one, other = F.col("typed_at"), F.col("meant_at")
    swapped = (F.abs(one - other) == 1) & (F.col("typed_left_out") == F.col("meant_left_out"))
    return F.when((one == 0) | (other == 0), one != other).otherwise((one == other) | swapped)


def spelling_corrections(base: DataFrame) -> DataFrame:
    """Terms of the search base with the most searched term one edit away, if it has ten times their sessions.

    Returns ``search_term, search_sessions, null_sessions, correction,
    correction_sessions``; ``null_sessions`` counts searches without results.
    """
    terms = distinct_id_counts(base.where(F.col("search_term").isNotNull()), ["search_term"], "search_id",
                               {"null_sessions": is_zero_result(F.col("num_store_results"))})
    searched = terms.where("search_sessions > 0")
    typed = _forms(searched.where(F.length("search_term") >= LEAST_CHARACTERS), "typed")
    meant = _forms(searched.where(F.col("search_sessions") >= TIMES_MORE), "meant")
    pairs = (typed.join(meant, "form").where((F.col("meant_sessions") >= TIMES_MORE * F.col("typed_sessions")) & one_edit_apart())
             .select("typed_key", "meant_key", "meant_sessions").distinct())
    most = F.rank().over(Window.partitionBy("typed_key").orderBy(F.desc("meant_sessions")))
    best = pairs.withColumn("_rank", most).where("_rank = 1").drop("_rank")
    # Texts come back only now, for the few pairs left.
    named = searched.withColumn("key", _digest(F.col("search_term")))
    corrections = named.select(F.col("key").alias("meant_key"), F.col("search_term").alias("correction"))
    chosen = best.join(corrections, "meant_key").groupBy("typed_key").agg(
        F.min("correction").alias("correction"), F.first("meant_sessions").alias("correction_sessions"))
    return named.join(chosen, F.col("key") == F.col("typed_key")).select(
        "search_term", "search_sessions", "null_sessions", "correction", "correction_sessions")
