"""Documents that share most of their word shingles, found by token-combination prefixes.

Two sets with a Jaccard similarity of at least t differ in few shingles, so
whoever keeps enough of a set's shingles (its prefix, in one global order)
keeps something that the partner's prefix has as well. Shingles come in two
classes. Rare ones lead the order and are indexed singly; the prefix is
extended so that partners must share several, which rules out texts with only
a passage in common. Documents short of rare shingles, such as members of large
groups of near copies, continue with frequent shingles, which are indexed in
combinations of two: the frequent part is extended by as many shingles as
there are hash cells, so partners share two in one cell.

Whatever the index brings together is verified exactly, in blocks of bounded
size, and the links are joined into components. Documents with equal sets are
represented by one of them throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.llm.groups import first_reached
from searchlens.llm.shingles import Shingler, mix
from searchlens.operators.components import connected_components
from searchlens.session import checkpoint_root

# A shingle is frequent when about this many documents hold it, or one in FREQUENT_SHARE if that is
# more. The latter bounds the frequent ones to FREQUENT_SHARE times the average length of a document.
FREQUENT_DOCS = 20
FREQUENT_SHARE = 50_000
# Shingles in a block of the verification; a document counts for at least LEAST_SIZE.
BLOCK_SHINGLES = 1_500_000
LEAST_SIZE = 1_000


@dataclass(frozen=True)
class Similarity:
    """Sets are linked when they share at least ``percent`` per cent of their union."""

    words: int = 5
    percent: int = 80

    def overlap(self, size: int) -> int:
        """Shingles that a set of ``size`` has at least in common with any partner."""
        return -(-self.percent * size // 100)


def set_node(shingles: np.ndarray) -> int:
    """64-bit digest of a set, its name in the graph."""
    return int.from_bytes(hashlib.md5(shingles.tobytes()).digest()[:8], "little", signed=True)


def shared_singles(size: int) -> int:
    """How many rare shingles of their prefixes partners of a set of ``size`` share at least."""
    return 1 + size // 16


def cells(size: int) -> int:
    """Hash cells for combinations in sets of ``size``; 0: frequent shingles are indexed singly."""
    return 0 if size < 16 else 1 << ((size // 4).bit_length() - 1)


def signatures(shingles: np.ndarray, frequent: np.ndarray, rule: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of the prefix that are indexed singly, and combinations if rare ones do not fill it."""
    size = len(shingles)
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    is_frequent = frequent[at] == shingles if len(frequent) else np.zeros(size, bool)
    rare = shingles[~is_frequent]
    least = rule.overlap(size)
    spare = size - least
    if len(rare) >= spare + shared_singles(size) or not size:
        return rare[:spare + shared_singles(size)], rare[:0]
    in_order, combined = np.concatenate([rare, shingles[is_frequent]]).view(np.uint64), []
    # Partners meet in the cells for the smaller set of the two.
    for m in {cells(size), cells(least)}:
        prefix = in_order[:spare + m + 1]
        if m == 0:
            combined.append(mix(prefix))
            continue
        cell = prefix % np.uint64(m)
        order = np.lexsort((prefix, cell))
        prefix, cell = prefix[order], cell[order]
        for gap in range(1, len(prefix)):
            same = cell[gap:] == cell[:-gap]
            if not same.any():
                break
            combined.append(mix(prefix[:-gap][same] * np.uint64(3) + prefix[gap:][same] * np.uint64(5) + np.uint64(m)))
    return rare, np.unique(np.concatenate(combined)).view(np.int64)


def frequent_shingles(texts: DataFrame, rule: Similarity) -> np.ndarray:
    """Shingles of many documents, ascending. Which ones are found decides the speed of the join, not its result."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(rule.words)
        for batch in batches:
            found, docs = np.unique(np.concatenate([np.zeros(0, np.int64), *shingler.of_column(batch.column(0))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[docs > 1]), pa.array(docs[docs > 1])], ["shingle", "docs"])

    least = max(FREQUENT_DOCS, texts.count() // FREQUENT_SHARE)
    counts = texts.select("text").mapInArrow(repeated, "shingle bigint, docs bigint").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    return np.sort(counts.where(F.col("docs") >= least).select("shingle").toArrow()["shingle"].to_numpy())


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of ``sets``."""
    m = len(sets)
    _, token, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    doc = np.repeat(np.arange(m), [len(s) for s in sets])
    order = np.lexsort((doc, token))
    order = order[held[token[order]] > 1]
    token, doc = token[order], doc[order]
    common = np.zeros((m, m), np.float32)
    # Shingles that many sets hold are counted by matrix products, the others pair by pair.
    many = held[token] > 32
    number = np.unique(token[many], return_inverse=True)[1]
    for at in range(0, int(number.max(initial=-1)) + 1, 2048):
        here = (number >= at) & (number < at + 2048)
        holds = np.zeros((m, 2048), np.float32)
        holds[doc[many][here], number[here] - at] = 1
        common += holds @ holds.T
    token, doc = token[~many], doc[~many]
    pairs = []
    for gap in range(1, 32):
        same = token[gap:] == token[:-gap]
        if not same.any():
            break
        pairs.append(doc[:-gap][same] * m + doc[gap:][same])
    if pairs:
        pair, shared = np.unique(np.concatenate(pairs), return_counts=True)
        common[pair // m, pair % m] += shared
        common[pair % m, pair // m] += shared
    return common


def linked_groups(sets: list[np.ndarray], rule: Similarity) -> np.ndarray:
    """For each set the number of the first set that links lead to."""
    size = np.array([len(s) for s in sets])
    common = intersections(sets)
    return first_reached(100 * common >= rule.percent * (size[:, None] + size[None, :] - common))


def link_documents(docs: DataFrame, rule: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's place among similar ones: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document itself included. A text with fewer words than a shingle is one
    shingle as a whole; a null text, or one without words, has none and is
    linked with nothing. Repeated rows each keep their row, other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts, rule))
    index_columns = ["doc_id", "node", "size", "singles", "combined"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, common = Shingler(rule.words), frequent.value
        for batch in batches:
            sets = list(shingler.of_column(batch.column(1)))
            kept = [signatures(s, common, rule) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([set_node(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 *(pa.array(list(side), pa.list_(pa.int64())) for side in (zip(*kept) if kept else ([], [])))], index_columns)

    indexed = texts.mapInArrow(index, f"doc_id {id_type}, node bigint, size bigint, singles array<bigint>, combined array<bigint>").checkpoint()
    documents = indexed.select("doc_id", "node", "size")
    sets = indexed.where("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("size", "singles", "combined")))
    # Pairs must share as many singles as the stricter of the two asks for; sets that continue with combinations ask for none.
    asks = F.when(F.size("combined") == 0, 1 + F.floor(F.col("size") / 16))
    entries = sets.select("doc_id", "node", "size", asks.alias("asks"), F.explode(F.concat(
        F.transform("singles", lambda s: F.struct(F.lit(False).alias("combined"), s.alias("key"))),
        F.transform("combined", lambda s: F.struct(F.lit(True).alias("combined"), s.alias("key"))))).alias("entry"))
    met = Window.partitionBy("entry.combined", "entry.key")
    shared = (entries.withColumn("held", F.count("*").over(met)).where("held > 1")
              .withColumn("first", F.min("node").over(met)).select("node", "size", "asks", "entry.*", "first").checkpoint())
    singles = shared.where("not combined")
    pairs = singles.alias("a").join(singles.alias("b"), "key").where("a.node < b.node and (a.asks is not null or b.asks is not null)")
    pairs = pairs.where(F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * rule.percent)
    pairs = (pairs.groupBy(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))
             .agg(F.count("*").alias("met"), F.min(F.least("a.asks", "b.asks")).alias("asks")).where("met >= asks").select("src", "dst"))
    candidates = pairs.unionByName(shared.where("combined and node != first").select(
        F.col("node").alias("src"), F.col("first").alias("dst")).distinct()).checkpoint()
    links = _verified(texts, sets.select("node", "doc_id", "size"), candidates, rule)
    reached = connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")), links)
    labelled = documents.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def _verified(texts: DataFrame, sets: DataFrame, candidates: DataFrame, rule: Similarity) -> DataFrame:
    """Links among the sets that ``candidates`` bring together: enough of them to join all that are connected."""
    ends = candidates.select(F.col("src").alias("node")).union(candidates.select("dst"))
    family = connected_components(ends, candidates)
    # Families are dealt to blocks by hash, so no task orders a whole family, and every two blocks of a family meet once.
    members = family.join(sets, "node")
    weight = F.greatest("size", F.lit(LEAST_SIZE))
    blocks = members.groupBy("component").agg(F.ceil(F.sum(weight) / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).checkpoint()

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(rule.words)
        for batch in batches:
            found = list(shingler.of_column(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array([set_node(s) for s in found], pa.int64()),
                                              pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])

    wanted = members.select(F.col("doc_id").alias("wanted"))
    shingles = (texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
                .mapInArrow(read_sets, "node bigint, shingles array<bigint>"))
    meeting = members.select("component", "node", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "component", "node", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))

    def verify(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
        found = table["shingles"].take(pa.array(first)).combine_chunks()
        starts = found.offsets.to_numpy()
        values = found.values.to_numpy()
        group = linked_groups([values[a:b] for a, b in zip(starts[:-1], starts[1:])], rule)
        return pa.table({"src": nodes, "dst": nodes[group]}).filter(pa.array(nodes != nodes[group]))

    return meeting.join(shingles, "node").groupBy("component", "one", "two").applyInArrow(verify, "src bigint, dst bigint").checkpoint()


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Components of documents that share 85 per cent of their four-word shingles."""
    return link_documents(spark.read.parquet(f"{input_dir}/documents.parquet"), Similarity(words=4, percent=85))


def keep_one_of_each(docs: DataFrame, rule: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that have a similar document with a smaller id; all columns stay.

    Of rows with one id, which the links cannot tell apart, all stay or go together.
    """
    found = link_documents(docs, rule, doc_id, text)
    dropped = found.where("component_id < doc_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[doc_id] == dropped["_dropped"], "left_anti")
