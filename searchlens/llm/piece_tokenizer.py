"""Encoding texts with the pieces of a SentencePiece model, and decoding them again.

Texts are cut before each run of spaces, and each different word is encoded
once, in the way its model defines.

Unigram models want the segmentation with the highest sum of piece scores.
Words of one length advance together: at every position the hashes of all
substrings ending there are looked up among the sorted piece keys, and the
best-scoring way to reach the position is kept with a pointer back.

Models trained by merging have merge ranks for scores. Their words start as
single characters, and the neighbours that form the best-ranked piece are
joined until none form a piece. A queue of neighbours keeps the work for long
words without spaces near linear.

Texts are not normalised, so decoding restores them exactly.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(r" +[^ ]*")
BASE = np.uint64(0x9E3779B97F4A7C15)
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
MERGING = 2
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 300_000
CHARS_AT_ONCE = 200_000


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: text (as bytes) of every id, and the searchable ones by the hash of their characters.

    Models trained by merging also have ``merges``, the rank (lowest first) and id of every searchable piece, and
    ``fixed``, the pieces that are never divided or joined.
    """

    as_bytes: tuple[bytes, ...]
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: tuple[int, ...]
    unknown: int
    merges: dict[str, tuple[float, int]]
    fixed: tuple[str, ...]


def _codes(words: Sequence[str]) -> np.ndarray:
    """Code points of equally long words; a space stands for the model's space mark, which itself matches no piece."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1).astype(np.uint64)
    return np.where(codes == ord(SPACE), np.uint64(0x110000), np.where(codes == 32, np.uint64(ord(SPACE)), codes))


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    as_bytes, found, byte_ids, merges, fixed = [], {}, {}, {}, []
    for number, piece in enumerate(model.pieces):
        if piece.type == BYTE:
            as_bytes.append(bytes([int(piece.piece[1:-1], 16)]))
            byte_ids[as_bytes[-1][0]] = number
        elif piece.type in (NORMAL, USER_DEFINED):
            as_bytes.append(piece.piece.replace(SPACE, " ").encode())
            key = np.uint64(0)
            with np.errstate(over="ignore"):
                for code in piece.piece:
                    key = key * BASE + np.uint64(ord(code) + 1)
            found[int(key)] = (number, piece.score, len(piece.piece))
            if model.trainer_spec.model_type == MERGING:
                merges[piece.piece.replace(SPACE, " ")] = (-piece.score, number)
                if piece.type == USER_DEFINED:
                    fixed.append(piece.piece.replace(SPACE, " "))
        else:
            as_bytes.append(b"")
    keys = np.array(sorted(found), np.uint64)
    ids, scores, sizes = zip(*(found[int(k)] for k in keys))
    return Pieces(tuple(as_bytes), keys, np.array(ids), np.array(scores, float), max(sizes),
                  tuple(byte_ids[b] for b in range(256)) if len(byte_ids) == 256 else (), model.trainer_spec.unk_id,
                  merges, tuple(sorted(fixed, key=len, reverse=True)))


def encode_words(words: Sequence[str], pieces: Pieces) -> list[list[int]]:
    """Piece ids of words of one length."""
    codes = _codes(words)
    n, length = codes.shape
    longest = min(pieces.longest, length)
    # score[l, w, i] and piece[l, w, i]: the piece of l + 1 characters from character i of word w.
    score = np.full((longest, n, length), -np.inf)
    piece = np.full((longest, n, length), -1)
    key = np.zeros((n, length), np.uint64)
    for size in range(longest):
        key = key[:, :length - size] * BASE + codes[:, size:] + np.uint64(1)
        at = np.minimum(np.searchsorted(pieces.keys, key), len(pieces.keys) - 1)
        hit = pieces.keys[at] == key
        score[size, :, :length - size] = np.where(hit, pieces.scores[at], -np.inf)
        piece[size, :, :length - size] = np.where(hit, pieces.ids[at], -1)
    unknown = np.isinf(score[0])
    score[0][unknown] = pieces.scores.min() - UNKNOWN_PENALTY
    best, back = np.zeros((n, length + 1)), np.zeros((n, length + 1), np.int64)
    for end in range(1, length + 1):
        sizes = np.arange(min(longest, end))
        ways = best[:, end - 1 - sizes] + score[sizes, :, end - 1 - sizes].T
        choice = ways.argmax(1)
        back[:, end], best[:, end] = choice, ways[np.arange(n), choice]
    out = []
    for w, word in enumerate(words):
        end, ids = length, []
        while end:
            size = int(back[w, end])
            end -= size + 1
            number = int(piece[size, w, end])
            if number >= 0:
                ids.append(number)
            elif pieces.byte_ids:
                ids.extend(pieces.byte_ids[b] for b in reversed(word[end].encode("utf-8", "surrogatepass")))
            else:
                ids.append(pieces.unknown)
        out.append(ids[::-1])
    return out


def merge_word(word: str, pieces: Pieces) -> list[int]:
    """Piece ids of a word after all merges, the best-ranked first and the leftmost of equals."""
    merges, fixed = pieces.merges, pieces.fixed
    parts = re.findall("|".join([*map(re.escape, fixed), "."]), word, re.DOTALL) if fixed else list(word)
    # The part after each one; parts that were joined to the one before them are empty and have none.
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    queue = [(merges[pair][0], left, left + 1, len(pair)) for left, pair in enumerate(map(str.__add__, parts, parts[1:]))
             if pair in merges and not (fixed and (parts[left] in fixed or parts[left + 1] in fixed))]
    heapify(queue)
    while queue:
        _, left, right, size = heappop(queue)
        if after[left] != right or len(parts[left]) + len(parts[right]) != size:
            continue
        parts[left] += parts[right]
        parts[right] = ""
        end = after[left] = after[right]
        after[right] = -1
        if end < len(parts):
            before[end] = left
        for one, other in ((before[left], left), (left, end)):
            if one >= 0 and other < len(parts):
                found = merges.get(parts[one] + parts[other])
                if found and not (fixed and (parts[one] in fixed or parts[other] in fixed)):
                    heappush(queue, (found[0], one, other, len(parts[one]) + len(parts[other])))
    ids = []
    for part in filter(None, parts):
        if part in merges:
            ids.append(merges[part][1])
        elif pieces.byte_ids:
            ids.extend(pieces.byte_ids[b] for b in part.encode("utf-8", "surrogatepass"))
        else:
            ids.append(pieces.unknown)
    return ids


class PieceEncoder:
    """Encodes texts and remembers the words it has seen."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.known: dict[str, array] = {}

    def encode(self, texts: Sequence[str | None]) -> list[array | None]:
        split = [None if t is None else WORD.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        by_length: dict[int, list[str]] = {}
        new = {w for words in split if words for w in words} - self.known.keys()
        if self.pieces.merges:
            self.known.update((w, array("i", merge_word(w, self.pieces))) for w in new)
            new = set()
        for word in new:
            by_length.setdefault(len(word), []).append(word)
        for length, words in by_length.items():
            step = max(1, CHARS_AT_ONCE // length)
            for at in range(0, len(words), step):
                some = words[at:at + step]
                self.known.update(zip(some, (array("i", ids) for ids in encode_words(some, self.pieces))))
        out = []
        for words in split:
            ids = None if words is None else array("i")
            for word in words or ():
                ids.extend(self.known[word])
            out.append(ids)
        return out


def decode(ids: Sequence[int], pieces: Pieces) -> str:
    """The text that was encoded; the space put before it is taken off."""
    return b"".join([pieces.as_bytes[i] for i in ids]).decode("utf-8", "surrogatepass")[1:]


def encode_texts(docs: DataFrame, pieces: Pieces, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, piece_ids, n_pieces, restored``; ``restored`` tells whether decoding gives the text back.

    A null text has null ids, an empty one none. Repeated rows each keep their
    row, other columns are ignored, and an empty table gives an empty result.
    """
    selected = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = selected.schema["doc_id"].dataType.simpleString()
    fields = tuple(getattr(pieces, name) for name in Pieces.__dataclass_fields__)
    sent = docs.sparkSession.sparkContext.broadcast(fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(Pieces(*sent.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                texts = part.column(1).to_pylist()
                ids = encoder.encode(texts)
                ends = np.concatenate([[0], np.cumsum([len(i or ()) for i in ids])]).astype(np.int32)
                flat = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(i, np.int32) for i in ids if i)])
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=pa.array([i is None for i in ids]))
                restored = [None if i is None else decode(i, encoder.pieces) == t for i, t in zip(ids, texts)]
                count = pa.array([None if i is None else len(i) for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, count, pa.array(restored, pa.bool_())],
                                                 ["doc_id", "piece_ids", "n_pieces", "restored"])

    return selected.mapInArrow(encode, f"doc_id {id_type}, piece_ids array<int>, n_pieces bigint, restored boolean")


def document_pieces(spark: SparkSession, input_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of all documents; ``model`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(f"{input_dir}/documents.parquet"), load_pieces(path))
