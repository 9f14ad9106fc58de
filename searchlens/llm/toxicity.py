"""Toxicity categories predicted by a classifier chain.

The categories form a chain: each linear model sees the document's words and
what the earlier models said about it. In training the earlier answers are
out-of-fold predictions, so later models learn how far to trust them on
documents that were not trained on.

A document's features are its distinct words and word beginnings, so that
inflected and compound forms of an abusive word count as well.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.linear import SparseRows, fit_logistic, sigmoid

# Words, and rows of symbols, which mark junk.
WORD = re.compile(r"[^\W\d_]+|[^\w\s]{3,}")
N_FEATURES = 1 << 18
BEGINNINGS = (4, 5, 7)
FOLDS = 3
# Labelled documents to train on; more labels than this add time and driver memory but little accuracy.
TRAINING_ROWS = 12_000
CACHED_WORDS = 500_000


class WordFeatures:
    """Feature numbers of a text; remembers those of words seen before."""

    def __init__(self):
        self.known: dict[str, tuple[int, ...]] = {}

    def of_word(self, word: str) -> tuple[int, ...]:
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        forms = {f"{word}$", *(word[:n] for n in BEGINNINGS if len(word) >= n)}
        found = self.known[word] = tuple(zlib.crc32(f.encode()) % N_FEATURES for f in forms)
        return found

    def of_text(self, text: str | None) -> np.ndarray:
        features: set[int] = set()
        known = self.known
        for word in set(WORD.findall((text or "").lower())):
            features.update(known.get(word) or self.of_word(word))
        return np.fromiter(features, np.int64, len(features))


@dataclass(frozen=True)
class ToxicityChain:
    """Linear models in chain order; ``models`` holds word weights, weights of earlier answers, intercept and cut."""

    categories: tuple[str, ...]
    models: tuple[tuple[np.ndarray, np.ndarray, float, float], ...]

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Probability of each category for each row."""
        earlier = np.zeros((len(rows), 0))
        for weights, chained, intercept, _ in self.models:
            p = sigmoid(rows.scores(weights) + earlier @ chained + intercept)
            earlier = np.column_stack([earlier, p])
        return earlier


def best_cut(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which on calling a document positive gives the best F1, midway to the next lower one."""
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    f1[:-1][np.diff(p[order]) == 0] = 0  # equal probabilities stay together
    best = int(f1.argmax())
    below = p[order][best + 1] if best + 1 < len(p) else 0.0
    return float((p[order][best] + below) / 2)


def fit_chain(texts: Sequence[str | None], labels: np.ndarray, categories: Sequence[str]) -> ToxicityChain:
    """Train on texts and a 0/1 column of ``labels`` per category."""
    reader = WordFeatures()
    return _fit(SparseRows([reader.of_text(t) for t in texts]), labels, categories)


def _fit(rows: SparseRows, labels: np.ndarray, categories: Sequence[str]) -> ToxicityChain:
    fold = np.random.default_rng(0).permutation(len(rows)) % FOLDS
    everything = np.ones(len(rows), bool)
    earlier, models = np.zeros((len(rows), 0)), []
    for k in range(len(categories)):
        y, held_out = labels[:, k], np.zeros(len(rows))
        for f in range(FOLDS):
            weights, chained, intercept = fit_logistic(rows, earlier, y, fold != f, N_FEATURES)
            p = sigmoid(rows.scores(weights) + earlier @ chained + intercept)
            held_out[fold == f] = p[fold == f]
        models.append((*fit_logistic(rows, earlier, y, everything, N_FEATURES), best_cut(held_out, y)))
        earlier = np.column_stack([earlier, held_out])
    return ToxicityChain(tuple(categories), tuple(models))


def train_on_labels(docs: DataFrame, labels: DataFrame, categories: Sequence[str], doc_id: str = "doc_id",
                    text: str = "text", max_rows: int = TRAINING_ROWS) -> ToxicityChain:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Labels that are null or contradict each other for one document are left
    out. Without a usable label the chain finds nothing toxic.
    """
    sides = [F.min(c).alias(f"low_{c}") for c in categories] + [F.max(c).alias(c) for c in categories]
    agreed = " and ".join(f"low_{c} = {c}" for c in categories)
    usable = (labels.where(" and ".join(f"{c} is not null" for c in ("doc_id", *categories))).groupBy("doc_id").agg(*sides)
              .where(agreed).select("doc_id", *categories))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # The sample's size is fixed, so it fits every task.
    chosen = texts.join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = WordFeatures()
        for batch in batches:
            yield batch.drop(columns="text").assign(features=[reader.of_text(t) for t in batch["text"]])

    columns = ", ".join(f"{c} int" for c in categories)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    got = (chosen.select("doc_id", "text", *(F.col(c).cast("int") for c in categories))
           .mapInPandas(features, f"doc_id {id_type}, {columns}, features array<int>").toArrow().to_pandas())
    got = got.sort_values("doc_id", kind="stable").drop_duplicates("doc_id")
    if got.empty:
        nothing = (np.zeros(N_FEATURES), np.zeros(0), -30.0, 0.5)
        return ToxicityChain(tuple(categories), tuple((nothing[0], np.zeros(k), *nothing[2:]) for k in range(len(categories))))
    return _fit(SparseRows([np.asarray(f, np.int64) for f in got["features"]]), got[list(categories)].to_numpy(), categories)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, a probability per category, and ``is_<category>`` for those over the category's cut.

    A null or empty text is scored as a text without words. Repeated rows each
    keep their row, other columns are ignored.
    """
    selected = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = selected.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast((chain.categories, chain.models))
    names = ["doc_id", *chain.categories, *(f"is_{c}" for c in chain.categories)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, model = WordFeatures(), ToxicityChain(*sent.value)
        cuts = [m[3] for m in model.models]
        for batch in batches:
            p = model.predict(SparseRows([reader.of_text(t) for t in batch.column(1).to_pylist()]))
            columns = [pa.array(c) for c in p.T] + [pa.array(c > cut) for c, cut in zip(p.T, cuts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    schema = ", ".join([f"doc_id {id_type}", *(f"{c} double" for c in chain.categories), *(f"is_{c} boolean" for c in chain.categories)])
    return selected.mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, chain: ToxicityChain, category: str = "toxic", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is over the cut for ``category``; all columns stay."""
    place = chain.categories.index(category)
    sent = docs.sparkSession.sparkContext.broadcast((chain.categories, chain.models))

    @F.pandas_udf("boolean")
    def is_toxic(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader, model = WordFeatures(), ToxicityChain(*sent.value)
        for texts in batches:
            p = model.predict(SparseRows([reader.of_text(t) for t in texts]))
            yield pd.Series(p[:, place] > model.models[place][3])

    return docs.where(~is_toxic(F.col(text)))


def label_categories(labels: DataFrame) -> DataFrame:
    """The chain's categories from a table of quality and toxicity labels."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Chained probabilities of low quality and toxicity for every document."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels = label_categories(spark.read.parquet(f"{input_dir}/labels.parquet"))
    return score_toxicity(docs, train_on_labels(docs, labels, ("low_quality", "toxic")))
