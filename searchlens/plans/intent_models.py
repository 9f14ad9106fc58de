"""Intent models learned from the scored terms' text, for terms without an intent row.

Features come from the normalized text alone: its words plus its character
trigrams (with a boundary space at each end), hashed and IDF-weighted. Tokens
are built with built-in array functions, so feature extraction stays JVM-side;
the models are Spark ML linear models trained across the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import normalize_term
from searchlens.functions.intent import VERTICAL_FLAGS

FEATURE_BITS = 18
TEXTS_PER_TASK = 20_000
VERTICAL_SCORES = tuple(score for score, _ in VERTICAL_FLAGS)


def text_tokens(text: Column) -> Column:
    """The text's words and its character trigrams (marked with '#'), padded with spaces."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1)))
    grams = F.transform(starts, lambda i: F.concat(F.lit("#"), F.substring(padded, i, 3)))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    return F.concat(words, grams)


def with_tokens(df: DataFrame, text_col: str = "text") -> DataFrame:
    return df.withColumn("tokens", text_tokens(F.col(text_col)))


def _featurizer() -> list:
    return [HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << FEATURE_BITS),
            IDF(inputCol="tf", outputCol="features")]


def unscored_terms(base: DataFrame, intents: DataFrame) -> DataFrame:
    """Distinct live terms that no intent row equals ignoring case (intent terms untrimmed)."""
    covered = intents.select(F.lower(F.col("search_term")).alias("_t")).distinct()
    terms = base.where(F.col("search_term").isNotNull()).select("search_term").distinct()
    return terms.join(covered, F.lower(terms.search_term) == covered._t, "left_anti")


# Item versus store -----------------------------------------------------------------------------

def item_labels(intents: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """One label per normalized intent text: its most common item/store label, ties 'store'."""
    rows = intents.where(F.col("item_score").between(0, 1)).select(
        normalize_term(F.col("search_term")).alias("text"),
        (F.col("item_score") > F.lit(cfg.item_cut)).cast("int").alias("is_item"))
    votes = rows.groupBy("text").agg(F.sum("is_item").alias("_items"), F.count("*").alias("_n"))
    return votes.select("text", (F.col("_items") * 2 > F.col("_n")).cast("double").alias("label"))


def train_item_model(labels: DataFrame, reg: float = 0.01) -> PipelineModel:
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100)
    return Pipeline(stages=[*_featurizer(), lr]).fit(with_tokens(labels))


def item_score_scale(p_item: Column, cut: float) -> Column:
    """Map the model's item probability onto the item-score scale, 0.5 landing on the cut.

    Piecewise linear and increasing, so the score exceeds the cut exactly when
    the model prefers 'item'.
    """
    return F.when(p_item <= 0.5, p_item * (2 * cut)).otherwise(F.lit(cut) + (p_item - 0.5) * (2 * (1 - cut)))


def predict_item(model: PipelineModel, texts: DataFrame, text_col: str = "search_term",
                 cfg: SearchConfig = DEFAULT) -> DataFrame:
    """``predicted_item_score`` and ``item_store_intention`` for each row of ``texts``."""
    scored = model.transform(with_tokens(texts, text_col))
    score = item_score_scale(vector_to_array(F.col("probability"))[1], cfg.item_cut)
    keep = [c for c in texts.columns]
    return scored.select(*keep, score.alias("predicted_item_score")).withColumn(
        "item_store_intention",
        F.when(F.col("predicted_item_score") > F.lit(cfg.item_cut), "item").otherwise("store"))


def item_intent_model(base: DataFrame, intents: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Predicted item score and intention for every live term without an intent row."""
    model = train_item_model(item_labels(intents, cfg))
    return predict_item(model, unscored_terms(base, intents), "search_term", cfg)


# Vertical scores -------------------------------------------------------------------------------

def vertical_targets(intents: DataFrame) -> DataFrame:
    """Mean of each vertical score per normalized intent text; out-of-range values left out."""
    rows = intents.select(normalize_term(F.col("search_term")).alias("text"),
                          *[F.when(F.col(c).between(0, 1), F.col(c)).alias(c) for c in VERTICAL_SCORES])
    return rows.groupBy("text").agg(*[F.avg(c).alias(c) for c in VERTICAL_SCORES])


def train_vertical_models(targets: DataFrame, reg: float = 0.01) -> tuple[PipelineModel, dict]:
    """A shared featurizer and one ridge regression per vertical score.

    Each regression passes over the texts up to a hundred times, and every task
    of a pass returns a sum as long as the feature vector. So the texts are held
    in as many partitions as their number asks for, not one per shuffle partition.
    """
    featurizer = Pipeline(stages=_featurizer()).fit(with_tokens(targets))
    texts = featurizer.transform(with_tokens(targets)).cache()
    feats = texts.repartition(1 + texts.count() // TEXTS_PER_TASK).cache()
    models = {}
    for c in VERTICAL_SCORES:
        lr = LinearRegression(featuresCol="features", labelCol=c, regParam=reg, elasticNetParam=0.0,
                              maxIter=100, predictionCol=f"_pred_{c}")
        models[c] = lr.fit(feats.where(F.col(c).isNotNull()))
    feats.unpersist()
    texts.unpersist()
    return featurizer, models


def predict_verticals(featurizer: PipelineModel, models: dict, texts: DataFrame, text_col: str = "search_term",
                      cfg: SearchConfig = DEFAULT) -> DataFrame:
    df = featurizer.transform(with_tokens(texts, text_col))
    for c in VERTICAL_SCORES:
        df = models[c].transform(df)
    clipped = {c: F.least(F.greatest(F.col(f"_pred_{c}"), F.lit(0.0)), F.lit(1.0)) for c in VERTICAL_SCORES}
    out = df.select(*texts.columns, *[e.alias(f"predicted_{c}") for c, e in clipped.items()])
    return out.withColumns({flag: (F.col(f"predicted_{score}") >= F.lit(cfg.intent_cut)).cast("int")
                            for score, flag in VERTICAL_FLAGS})


def vertical_intent_model(base: DataFrame, intents: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Predicted vertical scores and flags for every live term without an intent row."""
    featurizer, models = train_vertical_models(vertical_targets(intents))
    return predict_verticals(featurizer, models, unscored_terms(base, intents), "search_term", cfg)
