"""Learning jobs: feedback type from text, accuracy from texts, rater reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubrica.functions.ids import canonical_id, strip_ws
from rubrica.operators import learning as ml
from rubrica.operators import workload as wl
from rubrica.operators.partitioning import spread
from rubrica.schemas import FEEDBACK_TYPES
from rubrica.sources.tables import Tables


def type_label(col) -> F.Column:
    """A stored type mapped to one of the five types (case, hyphens and spacing ignored), else null."""
    key = F.regexp_replace(F.lower(strip_ws(col)), r"(?U)[\s-]+", " ")
    mapping = F.create_map(*[x for t in FEEDBACK_TYPES for x in (F.lit(t.lower()), F.lit(t))])
    return F.try_element_at(mapping, key)


def feedback_type_docs(spark: SparkSession, base: str) -> DataFrame:
    """One document per export row: feedback text (and dict cell), the mapped type label and its fold."""
    fi = spread(Tables(spark, base).feedback_items)
    return fi.select(F.col("row_id").alias("doc_id"),
                     F.concat_ws(" ", "Generated_Feedback", "dict_generated_feedback").alias("text"),
                     type_label(F.col("Final_Feedback_Type")).alias("label"),
                     ml.fold_of(F.col("row_id")).alias("fold"))


def classify_feedback_type(spark: SparkSession, base: str) -> DataFrame:
    """Predicted type of every export row; labelled rows are scored by a model that did not see them."""
    scored = ml.naive_bayes(feedback_type_docs(spark, base), FEEDBACK_TYPES)
    return scored.select(F.col("doc_id").alias("row_id"), "label", "predicted")


def classify_feedback_type_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy of the type classifier, overall and per fold."""
    return ml.held_out_accuracy(ml.naive_bayes(feedback_type_docs(spark, base), FEEDBACK_TYPES))


ACCURACY_LABELS = ["1", "0"]


def accuracy_docs(spark: SparkSession, base: str) -> DataFrame:
    """One document per model-export item (first row of each canonical id): problem, answers and
    feedback text; label = majority accuracy of its annotations ('1' on a tie), null if unrated."""
    t = Tables(spark, base)
    fi = t.feedback_items.select("dataset_name", F.col("row_id").alias("source_row"), "Soal", "Jawaban",
                                 "Jawaban_Salah", "Generated_Feedback", "SPK", "SAL", "Final_Feedback_Type",
                                 "No", canonical_id("No").alias("item_id"))
    items = wl.first_items(fi.withColumn("dict_generated_feedback", F.lit(None).cast("string")))
    votes = (t.annotations.where(F.col("accuracy").isNotNull())
             .groupBy("dataset_name", F.col("row_index").cast("string").alias("item_id"))
             .agg(F.avg("accuracy").alias("_mean")))
    labelled = items.join(votes, ["dataset_name", "item_id"], "left")
    doc_id = F.concat_ws("|", "dataset_name", "item_id")
    return labelled.select(
        doc_id.alias("doc_id"), "dataset_name", "item_id",
        F.concat_ws(" ", "Soal", "Jawaban", "Jawaban_Salah", "Generated_Feedback").alias("text"),
        F.when(F.col("_mean") >= 0.5, "1").when(F.col("_mean").isNotNull(), "0").alias("label"),
        ml.fold_of(doc_id).alias("fold"))


def predict_accuracy_rating(spark: SparkSession, base: str) -> DataFrame:
    """Predicted accuracy judgement (0/1) and its probability for every unrated item."""
    docs = accuracy_docs(spark, base)
    scored = ml.naive_bayes(docs.select("doc_id", "text", "label", "fold"), ACCURACY_LABELS)
    unrated = docs.where(F.col("label").isNull()).select("doc_id", "dataset_name", "item_id")
    return unrated.join(scored, "doc_id").select(
        "dataset_name", "item_id", F.col("predicted").cast("int").alias("predicted_accuracy"),
        F.when(F.col("predicted") == "1", F.col("confidence")).otherwise(1 - F.col("confidence"))
        .alias("probability_correct"))


def predict_accuracy_rating_quality(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy of the accuracy-judgement predictor, overall and per fold."""
    docs = accuracy_docs(spark, base).select("doc_id", "text", "label", "fold")
    return ml.held_out_accuracy(ml.naive_bayes(docs, ACCURACY_LABELS))


def _accuracy_ratings(spark: SparkSession, base: str) -> DataFrame:
    ann = Tables(spark, base).annotations.where(F.col("accuracy").isin(0, 1))
    return ann.select(F.concat_ws("|", "dataset_name", F.col("row_index").cast("string")).alias("item_key"),
                      "teacher_name", F.col("accuracy").alias("value"))


def rater_reliability_em(spark: SparkSession, base: str, iterations: int = 10) -> DataFrame:
    """Per teacher: sensitivity, specificity and balanced reliability of accuracy judgements,
    estimated jointly with each item's true label (Dawid-Skene EM)."""
    teachers, _ = ml.dawid_skene(_accuracy_ratings(spark, base), iterations=iterations)
    return teachers.select("teacher_name", "items", "sensitivity", "specificity",
                           ((F.col("sensitivity") + F.col("specificity")) / 2).alias("reliability"))


def item_accuracy_posterior(spark: SparkSession, base: str, iterations: int = 10) -> DataFrame:
    """Per rated item: probability that the feedback is truly accurate, from the same EM."""
    _, items = ml.dawid_skene(_accuracy_ratings(spark, base), iterations=iterations)
    parts = F.split("item_key", r"\|")
    return items.select(parts[0].alias("dataset_name"), parts[1].cast("long").alias("row_index"),
                        F.col("q").alias("p_accurate"))
