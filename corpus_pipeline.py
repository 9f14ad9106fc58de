"""Corpus preparation in four stages: drop toxic documents, keep one of each group of near duplicates,
mask secrets, and pack what is left into training batches.

Each stage takes (spark, docs, input_dir). Its result is written as Parquet and read again as the next
stage's documents, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.packing import add_batches, token_count
from searchlens.llm.secret_scan import redact_secrets
from searchlens.llm.shingle_join import keep_one_of_each
from searchlens.llm.toxicity import drop_toxic, label_categories, train_on_labels
from searchlens.session import new_checkpoint_path


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels in ``input_dir`` does not find toxic; a null text is not."""
    labels = label_categories(spark.read.parquet(f"{input_dir}/labels.parquet"))
    return drop_toxic(docs, train_on_labels(docs, labels, ("low_quality", "toxic")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares most of its wording; texts without words stay."""
    return keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return redact_secrets(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """All documents, each with its length in tokens and its training batch."""
    return add_batches(docs, token_count(F.col("text")))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """The documents in ``input_dir`` that are fit for training, with masked texts and training batches.

    Each stage's result stays in the shared folder.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    folder = new_checkpoint_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, input_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
