"""Chat transcripts rebuilt from an event log and rendered for training.

The log holds one row per event of a conversation, numbered by ``seq``:

====================  ======================================================
``message``           sets the message's text (and role)
``delta``             appends a streamed piece of text
``edit``              replaces the text by the given one
``regenerate``        discards the text; later deltas build it anew
====================  ======================================================

Events are folded per message first, so a long stream of deltas spreads over
the cluster, and then put together per conversation. A turn is rendered as
``<turn ROLE>TEXT</turn>`` and a newline. Control strings inside a text are
escaped with one more backslash after the ``<``, which removing one backslash
undoes exactly; a role has ``%``, ``<`` and ``>`` percent-encoded.

Only built-in column functions run on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
ROLE_CODES = (("%", "%25"), ("<", "%3C"), (">", "%3E"))


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _encode_role(role: Column) -> Column:
    for plain, code in ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _decode_role(role: Column) -> Column:
    for plain, code in reversed(ROLE_CODES):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def fold_events(events: DataFrame) -> DataFrame:
    """Final ``role`` and ``text`` of each message: ``conversation, message, role, text``.

    An event that was logged twice counts once. Events with equal ``seq`` apply
    in the order of kind and text. Null texts and roles count as empty; the
    last role given to a message is its role. A null conversation is one of its own.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    resets = F.col("kind").isin("message", "edit", "regenerate")
    position = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conversation", "message").agg(
        F.sort_array(F.collect_set(event)).alias("log"),
        F.max(F.when(resets, position)).alias("reset"),
        F.max_by("role", F.when(F.col("role").isNotNull(), position)).alias("role"))
    live = F.filter("log", lambda e: F.col("reset").isNull() | (F.struct(e["seq"], e["kind"], e["text"]) >= F.col("reset")))
    text = F.array_join(F.transform(live, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"])), "")
    return folded.select("conversation", "message", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def render_conversations(events: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conversation, n_messages, formatted, loss_spans``.

    ``loss_spans`` are the code points of ``formatted``, end exclusive, that a
    model learns from: the escaped texts of ``learn_role``. Messages follow
    each other by ``message``, nulls first. An empty log gives no rows; columns
    other than ``conversation, seq, message, kind, role, text`` are ignored.
    """
    messages = fold_events(events)
    head = F.concat(F.lit("<turn "), _encode_role(F.col("role")), F.lit(">"))
    body = escape_text(F.col("text"))
    order = Window.partitionBy("conversation").orderBy("message")
    turns = (messages.select("conversation", "message", "role", head.alias("head"), body.alias("body"))
             .withColumn("turn_end", F.sum(F.length("head") + F.length("body") + len(TURN_END)).over(order))
             .withColumn("end", F.col("turn_end") - len(TURN_END))
             .withColumn("start", F.col("end") - F.length("body")))
    part = F.struct("message", "turn_end", F.concat("head", "body", F.lit(TURN_END)).alias("turn"),
                    (F.col("role") == learn_role).alias("learn"), "start", "end")
    rendered = turns.groupBy("conversation").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return rendered.select(
        "conversation", F.size("parts").cast("long").alias("n_messages"),
        F.array_join("parts.turn", "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p["learn"]),
                    lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn, read back from a rendered conversation."""
    turns = F.filter(F.split(formatted, TURN_END), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        _decode_role(F.regexp_extract(t, r"\A<turn ([^>]*)>", 1)).alias("role"),
        unescape_text(F.regexp_replace(t, r"\A<turn [^>]*>", "")).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    texts = F.transform(loss_spans, lambda s: unescape_text(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return F.array_join(texts, "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Counts and digests of the turns and the loss text, all read back from the rendered conversations."""
    out = render_conversations(events).withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
    turn_lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turn_lines, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
