"""Secrets in documents: keyed assignments, access keys, hex digests and high-entropy strings.

Three patterns find what announces itself. For the rest, a window slides over
every long unbroken string, and its Shannon entropy per character class is
kept up to date from the counts of the character that enters and the one that
leaves. A string is reported where some window is as mixed as random keys are.
An allow-list takes out what it knows (UUIDs, file names, encoded images,
alphabets and digit rows), and only that: the rest of the string is searched. In
links every part of the path is searched by itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
MIN_ASSIGNED = 12
# Greedy runs, so the lengths below equal matching any run and dropping short ones.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "entropy")
MASK = "[secret]"


@dataclass(frozen=True)
class CharacterClass:
    """Windows of ``window`` characters that match ``chars`` count as random from ``bits`` of entropy on."""

    chars: re.Pattern
    needs: tuple[re.Pattern, ...]
    window: int
    bits: float


# Random strings reach about 3.4 bits with hex digits and 3.9 with lower case or base 32, over 20 characters, and 4.3 with base 64 over 24.
CLASSES = (
    CharacterClass(re.compile(r"[0-9A-Fa-f]{20,}"), (re.compile("[0-9]"), re.compile("[A-Fa-f]")), 20, 3.0),
    CharacterClass(re.compile(r"[0-9a-z]{20,}"), (re.compile("[0-9].*[0-9]"), re.compile("[a-z]")), 20, 3.4),
    CharacterClass(re.compile(r"[0-9A-Z]{20,}"), (re.compile("[0-9].*[0-9]"), re.compile("[A-Z]")), 20, 3.4),
    CharacterClass(re.compile(r"[0-9A-Za-z+/_-]{24,}"), (re.compile("[0-9]"), re.compile("[a-z]"), re.compile("[A-Z]")), 24, 3.9),
)
CANDIDATE = re.compile(r"[0-9A-Za-z+/_-]{20,}")
ALLOWED = re.compile(
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[\w%-]+\.(?:html?|php|png|jpe?g|gif|css|js)\b"
    r"|base64,[0-9A-Za-z+/=]+"
    r"|[0-9A-Za-z]*(?:0123456789|1234567890|abcdefghij|ABCDEFGHIJ)[0-9A-Za-z]*")
LINK = re.compile(r"(?:://|\bwww\.)[^\s\"'<>]+")
PATH_PART = re.compile("[^/]+")


def random_stretch(text: str, window: int, bits: float) -> tuple[int, int] | None:
    """First start and last end of the windows of ``text`` with an entropy of at least ``bits``."""
    counts: dict[str, int] = {}
    weight = 0.0  # sum of c * log2(c) over the counts in the window
    first = last = None
    for i, entering in enumerate(text):
        c = counts.get(entering, 0)
        weight += (c + 1) * math.log2(c + 1) - (c * math.log2(c) if c else 0.0)
        counts[entering] = c + 1
        if i >= window:
            leaving = text[i - window]
            c = counts[leaving]
            weight -= c * math.log2(c) - ((c - 1) * math.log2(c - 1) if c > 1 else 0.0)
            counts[leaving] = c - 1
        if i >= window - 1 and math.log2(window) - weight / window >= bits:
            first, last = (i - window + 1 if first is None else first), i + 1
    return None if first is None else (first, last)


def unknown_strings(text: str) -> Iterator[tuple[str, int]]:
    """Long unbroken strings with their places, without what the allow-list knows; paths of links in parts."""
    known = links = None
    for candidate in CANDIDATE.finditer(text):
        if known is None:
            known, links = ([m.span() for m in rule.finditer(text)] for rule in (ALLOWED, LINK))
        at, end = candidate.span()
        pieces = []
        for start, stop in known:
            if start < end and stop > at:
                pieces.append((at, start))
                at = stop
        pieces.append((at, end))
        in_link = any(start < end and stop > candidate.start() for start, stop in links)
        for start, stop in pieces:
            if in_link:
                yield from ((m[0], m.start()) for m in PATH_PART.finditer(text, start, max(start, stop)))
            elif stop > start:
                yield text[start:stop], start


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret, by start and then kind; code points, end exclusive.

    The patterns' spans may overlap each other. An entropy span is left out
    where one of them, or one of another class, already covers part of it.
    """
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    for piece, at in unknown_strings(text):
        for kind in CLASSES:
            for run in kind.chars.finditer(piece):
                if not all(need.search(run[0]) for need in kind.needs):
                    continue
                found = random_stretch(run[0], kind.window, kind.bits)
                if found:
                    start, end = at + run.start() + found[0], at + run.start() + found[1]
                    if all(end <= s or e <= start for _, s, e in spans):
                        spans.append(("entropy", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def mask_secrets(text: str) -> str:
    """``text`` with every stretch of secrets replaced by a mark."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of ``kind, start, end``.

    A null or empty text has none. Repeated documents each keep their row,
    other columns are ignored, and an empty table gives an empty result.
    """
    selected = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = selected.schema["doc_id"].dataType.simpleString()
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(t or "")]
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(item))], ["doc_id", "secrets"])

    return selected.mapInArrow(scan, f"doc_id {id_type}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def redact_secrets(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars``, if there is one, following the new length.

    Rows without secrets stay as they are, null texts included.
    """

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(mask_secrets, na_action="ignore")

    out = docs.withColumn(text, masked(F.col(text)))
    if n_chars not in docs.columns:
        return out
    return out.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType)).select(*docs.columns)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Counts per kind and all spans of secrets for every document."""
    found = scan_secrets(spark.read.parquet(f"{input_dir}/documents.parquet"))
    return found.select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"), _count("entropy").alias("n_entropy"))
