"""Fill-in-the-middle training texts, cut from texts held as seekable compressed frames.

A text is stored as independent zstandard frames. Each frame knows how many
bytes, characters and units the text has up to its end, so the place of any
unit is found by decompressing the one frame that holds it. A text is cut in
three at two units and put together anew, with its middle last; the result is
written frame by frame and has the same form. Digests read frames in order.
At no time is more than a frame of a text decompressed.

A unit is a run of the letters A-Z and a-z, or any other single character.
Null texts count as empty. Functions work on columns: repeated rows and other
columns stay as they are, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 18
FRAMES = "array<struct<data: binary, bytes: bigint, chars: bigint, units: bigint>>"
FRAME = pa.struct([("data", pa.binary()), ("bytes", pa.int64()), ("chars", pa.int64()), ("units", pa.int64())])
PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
MARKS = re.compile(b"<[PMS]>")
BYTE_KINDS = bytes(ord("l" if chr(b).isalpha() and b < 128 else "-" if b & 0xC0 == 0x80 else "c") for b in range(256))
# The order in which the parts of a text follow each other in its training form.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


@dataclass(frozen=True)
class FillRule:
    """Per cent of the texts that stay plain, per cent of the others that start with their suffix, and a seed."""

    plain: int = 10
    suffix_first: int = 20
    seed: int = 1


def kinds(frame: bytes) -> bytes:
    """Per byte of UTF-8: ``l`` for a letter, ``c`` for the first byte of another character, ``-`` for its further bytes."""
    return frame.translate(BYTE_KINDS)


def counts(frame: bytes, inside_word: bool) -> tuple[int, int]:
    """Characters and units that begin in ``frame``; ``inside_word``: a letter comes before it."""
    found = kinds(frame)
    words = found.count(b"cl") + found.count(b"-l") + (found[:1] == b"l" and not inside_word)
    return len(found) - found.count(b"-"), found.count(b"c") + words


def in_frames(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """``pieces`` of at most a frame each, joined to full frames; at least one, if only an empty one."""
    held, full = b"", False
    for piece in pieces:
        held += piece
        if len(held) >= FRAME_BYTES:
            yield held[:FRAME_BYTES]
            held, full = held[FRAME_BYTES:], True
    if held or not full:
        yield held


def compressed(pieces: Iterable[bytes]) -> list[tuple[bytes, int, int, int]]:
    """Frames of the text that ``pieces`` make up, with the text's counts up to the end of each."""
    pack, frames, size, chars, units, inside_word = zstandard.ZstdCompressor(level=1), [], 0, 0, 0, False
    for frame in in_frames(pieces):
        new_chars, new_units = counts(frame, inside_word)
        size, chars, units, inside_word = size + len(frame), chars + new_chars, units + new_units, frame[-1:].isalpha()
        frames.append((pack.compress(frame), size, chars, units))
    return frames


class FramedText:
    """Reads parts of a text held as frames, one frame at a time."""

    def __init__(self, frames: list[dict]):
        self.data = [f["data"] for f in frames]
        self.ends, self.chars, self.units = ([f[c] for f in frames] for c in ("bytes", "chars", "units"))
        self.unpack = zstandard.ZstdDecompressor()
        self.open, self.content = -1, b""

    def frame(self, i: int) -> bytes:
        if i != self.open:
            self.open, self.content = i, self.unpack.decompress(self.data[i])
        return self.content

    def read(self, start: int = 0, end: int | None = None) -> Iterator[bytes]:
        """The bytes from ``start`` to ``end``."""
        end = self.ends[-1] if end is None else end
        while start < end:
            i = bisect_right(self.ends, start)
            before = self.ends[i - 1] if i else 0
            yield self.frame(i)[start - before:end - before]
            start = self.ends[i]

    def place_of(self, unit: int) -> tuple[int, int]:
        """Bytes and characters before the ``unit``-th unit, counted from 0."""
        if unit >= self.units[-1]:
            return self.ends[-1], self.chars[-1]
        i = bisect_right(self.units, unit)
        size, chars = (c[i - 1] if i else 0 for c in (self.ends, self.chars))
        found = kinds(self.frame(i))
        kind = np.frombuffer(found, np.uint8)
        word = kind == ord("l")
        starts = np.flatnonzero((kind == ord("c")) | word & ~np.concatenate([[False], word[:-1]]))
        # Counted from the end, as a word that began in an earlier frame is no unit of this one.
        at = int(starts[unit - self.units[i]])
        return size + at, chars + at - found.count(b"-", 0, at)

    def marks(self) -> list[int]:
        """Where the text has a mark."""
        found, tail, before = [], b"", 0
        for i, end in enumerate(self.ends):
            data = tail + self.frame(i)
            found += [before - len(tail) + m.start() for m in MARKS.finditer(data)]
            tail, before = data[-2:], end
        return found


def moved(text: FramedText, first: int, last: int, order: tuple[bytes, ...]) -> Iterator[bytes]:
    """The text with its parts in ``order``, each after its mark; the middle lies between bytes ``first`` and ``last``."""
    parts = {PREFIX: (0, first), MIDDLE: (first, last), SUFFIX: (last, text.ends[-1])}
    for mark in order:
        yield mark
        yield from text.read(*parts[mark])


def restored(output: FramedText, form: str) -> Iterator[bytes]:
    """The text that ``moved`` made ``output`` of."""
    if form not in ORDERS:
        yield from output.read()
        return
    starts = output.marks()
    parts = dict(zip(ORDERS[form], zip(starts, [*starts[1:], output.ends[-1]])))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        start, end = parts[mark]
        yield from output.read(start + len(mark), end)


def frame_lists(texts: list[list[tuple]]) -> pa.ListArray:
    """Texts as a column of type ``FRAMES``."""
    ends = np.cumsum([0, *map(len, texts)]).astype(np.int32)
    columns = zip(*(frame for text in texts for frame in text))
    fields = [pa.array(values, field.type) for values, field in zip(columns, FRAME)] or [pa.array([], f.type) for f in FRAME]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(FRAME)))


def text_frames(text: Column) -> Column:
    """``text`` as frames, for storing and cutting."""

    def compress(texts: pa.Array) -> pa.Array:
        raw = (t.as_buffer() if t.is_valid else b"" for t in texts.cast(pa.binary()))
        return frame_lists([compressed(bytes(t[i:i + FRAME_BYTES]) for i in range(0, len(t), FRAME_BYTES)) for t in map(memoryview, raw)])

    return F.arrow_udf(compress, FRAMES)(text)


def _digest(read: Callable[..., Iterator[bytes]]) -> Callable[..., pa.Array]:
    def digests(frames: pa.Array, *others: pa.Array) -> pa.Array:
        found = []
        for text, *rest in zip(frames.to_pylist(), *(o.to_pylist() for o in others)):
            digest = hashlib.sha256()
            for piece in read(FramedText(text), *rest):
                digest.update(piece)
            found.append(digest.hexdigest())
        return pa.array(found, pa.string())
    return digests


def frames_sha256(frames: Column) -> Column:
    """SHA-256 of a text held as frames, in hex digits."""
    return F.arrow_udf(_digest(FramedText.read), "string")(frames)


def restored_sha256(frames: Column, form: Column) -> Column:
    """SHA-256 of the text from which ``fill_in_middle`` made ``frames``, put together again from these alone."""
    return F.arrow_udf(_digest(restored), "string")(frames, form)


def frames_text(frames: Column) -> Column:
    """The whole text held as frames, for writers that need a string."""

    def decompress(frames: pa.Array) -> pa.Array:
        return pa.array([b"".join(FramedText(text).read()).decode() for text in frames.to_pylist()], pa.string())

    return F.arrow_udf(decompress, "string")(frames)


def fill_in_middle(docs: DataFrame, rule: FillRule = FillRule(), doc_id: str = "doc_id", frames: str = "frames") -> DataFrame:
    """Cut texts held as ``frames`` at two units and move their middle to the end.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, frames``: the number
    of units, ``plain``, ``psm`` or ``spm`` for the order of prefix, suffix and
    middle, the lengths of the first two parts in characters (null if plain),
    and the text in its new form. Empty texts and those that hold a mark
    themselves stay plain. The id and the seed alone decide where a text is
    cut and how it is ordered, so a rerun cuts alike; a null id counts as empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{rule.seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    n = F.element_at(frames, -1)["units"]
    cuts = [draw % (n + 1) for draw in draws[:2]]
    wanted = (F.when(draws[2] % 100 >= 100 - rule.plain, "plain").when(draws[3] % 100 < rule.suffix_first, "spm").otherwise("psm"))

    def fill(frames: pa.Array, first: pa.Array, last: pa.Array, wanted: pa.Array) -> pa.Array:
        forms, sizes, outputs = [], [], []
        for stored, one, two, form in zip(*(a.to_pylist() for a in (frames, first, last, wanted))):
            text = FramedText(stored)
            if form == "plain" or not text.ends[-1] or text.marks():
                forms.append("plain")
                sizes.append((None, None))
                outputs.append([tuple(f.values()) for f in stored])
                continue
            (start, before), (end, until) = text.place_of(one), text.place_of(two)
            forms.append(form)
            sizes.append((before, until - before))
            outputs.append(compressed(moved(text, start, end, ORDERS[form])))
        prefix, middle = zip(*sizes) if sizes else ((), ())
        return pa.StructArray.from_arrays([pa.array(forms, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), frame_lists(outputs)],
                                          ["form", "prefix_chars", "middle_chars", "frames"])

    filled = F.arrow_udf(fill, f"form string, prefix_chars bigint, middle_chars bigint, frames {FRAMES}")
    return docs.select(F.col(doc_id).alias("doc_id"), n.alias("n"), filled(F.col(frames), F.least(*cuts), F.greatest(*cuts), wanted).alias("_filled")).select(
        "doc_id", "n", "_filled.*")


def document_fills(spark: SparkSession, input_dir: str) -> DataFrame:
    """How every document is cut, with digests of its training form and of the text restored from that."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    filled = fill_in_middle(docs.select("doc_id", text_frames(F.col("text")).alias("frames")))
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", frames_sha256(F.col("frames")).alias("output_sha256"),
                         restored_sha256(F.col("frames"), F.col("form")).alias("restored_sha256"))
