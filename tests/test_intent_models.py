"""The intent models generalize to withheld terms better than always answering the majority."""

from pyspark.sql import functions as F

from searchlens import jobs
from searchlens.plans import intent_models as M
from searchlens.sources.tables import Inputs


def test_item_model_on_withheld_fifth(spark, sf001):
    labels = M.item_labels(Inputs(spark, sf001).term_intents)
    train, held = labels.randomSplit([0.8, 0.2], seed=17)
    pred = M.predict_item(M.train_item_model(train), held, "text")
    r = pred.agg(
        F.avg(((F.col("item_store_intention") == "item") == (F.col("label") == 1)).cast("double")).alias("agree"),
        F.avg("label").alias("item_rate")).first()
    majority = max(r.item_rate, 1 - r.item_rate)
    assert r.agree >= 0.85 and r.agree > majority


def test_vertical_model_beats_majority_on_withheld_fifth(spark, sf001):
    targets = M.vertical_targets(Inputs(spark, sf001).term_intents)
    train, held = targets.randomSplit([0.8, 0.2], seed=17)
    featurizer, models = M.train_vertical_models(train)
    pred = M.predict_verticals(featurizer, models, held, "text")
    gains = []
    for score, flag in M.VERTICAL_FLAGS:
        truth = (F.col(score) >= 0.005).cast("int")
        r = pred.where(F.col(score).isNotNull()).agg(
            F.avg((truth == F.col(flag)).cast("double")).alias("acc"), F.avg(truth.cast("double")).alias("pos")).first()
        gains.append(r.acc - max(r.pos, 1 - r.pos))
    assert sum(gains) / len(gains) > 0


def test_few_texts_are_trained_on_in_one_partition(spark, monkeypatch):
    partitions = []

    class Regression(M.LinearRegression):
        def fit(self, dataset):
            partitions.append(dataset.rdd.getNumPartitions())
            return super().fit(dataset)

    monkeypatch.setattr(M, "LinearRegression", Regression)
    rows = [(f"term {i}", *[i / 40] * len(M.VERTICAL_SCORES)) for i in range(40)]
    M.train_vertical_models(spark.createDataFrame(rows, ["text", *M.VERTICAL_SCORES]).repartition(8).cache())
    assert partitions == [1] * len(M.VERTICAL_SCORES)


def test_models_score_only_unlisted_terms(spark, sf001):
    out = jobs.item_intent_model_job(spark, sf001)
    rows = out.collect()
    intents = {r.t for r in Inputs(spark, sf001).term_intents.select(F.lower("search_term").alias("t")).collect()}
    assert rows and all(r.search_term.lower() not in intents for r in rows)
    assert all(0 <= r.predicted_item_score <= 1 for r in rows)
    assert all((r.item_store_intention == "item") == (r.predicted_item_score > 0.7) for r in rows)
    assert len({r.search_term for r in rows}) == len(rows)
