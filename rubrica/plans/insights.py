"""Reporting jobs: how models, feedback types and teachers compare, and how work goes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubrica.operators import analytics as ax
from rubrica.operators import answers, leniency, studies
from rubrica.operators import items as it
from rubrica.operators import workload as wl
from rubrica.operators.annotations import accepted_saves
from rubrica.plans import review
from rubrica.sources.tables import Tables


def model_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset (model) and criterion: how many ratings, their mean, the share at the best option and how many
    teachers rated."""
    return ax.model_rating_summary(Tables(spark, base).annotations)


def typed_annotations(spark: SparkSession, base: str) -> DataFrame:
    """Annotations with the feedback type of the item they rate (first row of its id);
    annotations whose item is not found are left out."""
    ann = Tables(spark, base).annotations.withColumn("item_id", F.col("row_index").cast("string"))
    first = wl.first_items(review.items(spark, base), ann)
    typed = first.select("dataset_name", "item_id", it.feedback_type_expr(first.columns).alias("feedback_type"))
    return ann.join(typed, ["dataset_name", "item_id"])


def feedback_type_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset, feedback type of the rated item and criterion: rating count and mean."""
    return ax.typed_rating_summary(typed_annotations(spark, base))


def rater_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset and criterion: items rated by two or more teachers, teacher pairs, and the shares of pairs
    that agree exactly or within one point."""
    return ax.rater_agreement(Tables(spark, base).annotations)


def item_rating_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per rated item: distinct teachers, first and last rating time, and ratings with all six criteria filled."""
    return ax.item_rating_coverage(Tables(spark, base).annotations)


def teacher_rating_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per teacher and criterion: mean gap to the other teachers of the same items (leniency) and the teacher's
    own mean."""
    return ax.teacher_rating_profile(Tables(spark, base).annotations)


def item_consensus_rating(spark: SparkSession, base: str) -> DataFrame:
    """Per item and criterion: rating count, lower median, mode (smaller on ties) and whether all teachers agree."""
    return ax.item_consensus_rating(Tables(spark, base).annotations)


def rating_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per teacher, criterion and week: how many ratings and their mean, to spot drifting raters."""
    return ax.rating_drift(Tables(spark, base).annotations)


def teacher_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per teacher and UTC day: saves (each delivery once), distinct items, first and last save."""
    return ax.teacher_daily_activity(Tables(spark, base).rating_submissions)


def approx_annotator_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset: exact save count and HyperLogLog estimates of distinct teachers and teacher-row keys."""
    return ax.approx_annotator_coverage(Tables(spark, base).rating_submissions)


def feedback_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset: count and maximum of feedback lengths (code points) and approximate 50/90/99th percentiles."""
    return ax.feedback_length_quantiles(Tables(spark, base).feedback_items)


def unmatched_logs(spark: SparkSession, base: str) -> DataFrame:
    """Log rows whose task is null or unknown, so they get no solution."""
    t = Tables(spark, base)
    return ax.unmatched_logs(t.student_logs, t.tasks)


def student_attempt_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per student: attempts, distinct tasks, mean mistakes, first and last attempt and the most frequent
    feedback type."""
    return ax.student_attempt_summary(Tables(spark, base).student_logs)


def compare_models_within_teachers(spark: SparkSession, base: str) -> DataFrame:
    """Per criterion and two models: how the teachers who rated both compare them, with an exact sign test."""
    return studies.compare_models_within_teachers(Tables(spark, base).annotations)


def feedback_next_attempt(spark: SparkSession, base: str) -> DataFrame:
    """Per feedback type: whether students make fewer mistakes on their next attempt at the same task."""
    return studies.feedback_next_attempt(Tables(spark, base).student_logs)


def rater_self_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Per teacher and criterion: how often ratings of the same item on different days agree."""
    t = Tables(spark, base)
    return studies.rater_self_agreement(accepted_saves(t.rating_submissions), t.annotations)


def item_text_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset and item id: how many wordings of problem and feedback the exports and the saved copies hold."""
    t = Tables(spark, base)
    return studies.item_text_changes(review.items(spark, base), [t.annotations, t.rating_submissions])


def check_wrong_answers(spark: SparkSession, base: str) -> DataFrame:
    """Per item: whether the answer listed as wrong equals the correct one in value."""
    return answers.check_wrong_answers(review.items(spark, base))


def estimate_full_dataset_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset and criterion: the mean rating to expect of the whole dataset, from the balanced review sample."""
    return studies.estimate_full_dataset_ratings(review.items(spark, base), review.catalog(spark, base), Tables(spark, base).annotations)


def teacher_adjusted_item_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per item and criterion: the score that is left when strict and lenient teachers are evened out."""
    return leniency.teacher_adjusted_item_scores(Tables(spark, base).annotations)


def mark_bulk_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted save: the run of equal ratings it was given in, how many items that run holds and how long it took."""
    return studies.mark_bulk_ratings(accepted_saves(Tables(spark, base).rating_submissions))


def feedback_word_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Per word and criterion: ratings of feedback that holds the word, and of all other feedback."""
    return studies.feedback_word_ratings(Tables(spark, base).annotations)
