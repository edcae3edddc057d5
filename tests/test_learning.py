"""Learning jobs: held-out quality, the hold-out itself, and EM on planted raters."""

import random

import pytest
from pyspark.sql import functions as F

from rubrica.operators import learning as ml
from rubrica.plans import learn
from rubrica.schemas import FEEDBACK_TYPES


def test_type_classifier_held_out_accuracy(spark, sf001):
    report = {r.fold: r for r in learn.classify_feedback_type_accuracy(spark, sf001).collect()}
    assert report["all"].accuracy >= 0.8
    out = learn.classify_feedback_type(spark, sf001)
    assert out.where(F.col("predicted").isNull()).count() == 0
    assert out.count() == out.select("row_id").distinct().count()
    assert set(r.predicted for r in out.select("predicted").distinct().collect()) <= set(FEEDBACK_TYPES)


def test_prediction_does_not_see_own_label(spark, sf001):
    docs = learn.feedback_type_docs(spark, sf001).cache()
    target = docs.where(F.col("label").isNotNull()).orderBy("doc_id").first()
    other = next(t for t in FEEDBACK_TYPES if t != target.label)
    flipped = docs.withColumn("label", F.when(F.col("doc_id") == target.doc_id, F.lit(other))
                              .otherwise(F.col("label")))
    before = ml.naive_bayes(docs, FEEDBACK_TYPES).where(F.col("doc_id") == target.doc_id).first()
    after = ml.naive_bayes(flipped, FEEDBACK_TYPES).where(F.col("doc_id") == target.doc_id).first()
    assert before.predicted == after.predicted
    assert before.confidence == pytest.approx(after.confidence)


def test_accuracy_predictions_cover_unrated_items_only(spark, sf001):
    preds = learn.predict_accuracy_rating(spark, sf001)
    docs = learn.accuracy_docs(spark, sf001)
    unrated = docs.where(F.col("label").isNull()).select("dataset_name", "item_id")
    assert preds.count() == unrated.count()
    assert preds.join(unrated, ["dataset_name", "item_id"], "left_anti").count() == 0
    assert preds.where((F.col("probability_correct") < 0) | (F.col("probability_correct") > 1)).count() == 0
    report = learn.predict_accuracy_rating_quality(spark, sf001).collect()
    assert report and all(0 <= r.accuracy <= 1 for r in report)


def test_dawid_skene_finds_planted_raters(spark):
    # Made-up ratings for the test: four careful raters and one who mostly inverts the truth.
    rng = random.Random(7)
    rows, truth = [], {}
    for item in range(300):
        label = rng.random() < 0.6
        truth[f"i{item}"] = label
        for rater, correct in [("a", .9), ("b", .85), ("c", .9), ("d", .8), ("bad", .15)]:
            said = label if rng.random() < correct else not label
            rows.append((f"i{item}", rater, int(said)))
    df = spark.createDataFrame(rows, "item_key string, teacher_name string, value int")
    teachers, items = ml.dawid_skene(df, iterations=10)
    t = {r.teacher_name: r for r in teachers.collect()}
    assert t["bad"].sensitivity < 0.3 and t["bad"].specificity < 0.3
    assert all(t[x].sensitivity > 0.7 and t[x].specificity > 0.7 for x in "abcd")
    post = {r.item_key: r.q for r in items.collect()}
    em_right = sum((post[k] >= 0.5) == v for k, v in truth.items())
    votes = {}
    for item, _, value in rows:
        votes.setdefault(item, []).append(value)
    vote_right = sum((sum(v) / len(v) >= 0.5) == truth[k] for k, v in votes.items())
    assert em_right >= vote_right and em_right / len(truth) > 0.95


def test_reliability_job_runs_on_tables(spark, sf001):
    rows = learn.rater_reliability_em(spark, sf001, iterations=3).collect()
    assert rows and all(0 < r.sensitivity < 1 and 0 < r.specificity < 1 for r in rows)
