"""Studies of ratings and attempts that need more than one row of a kind: pairs within a teacher,
the next attempt, the earlier rating, runs of equal ratings, the wordings of an item, the words of its feedback."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rubrica.operators.analytics import utc_day
from rubrica.operators.annotations import KEY, unpivot_ratings
from rubrica.operators.items import feedback_type_expr
from rubrica.operators.sequence import number_rows, with_following
from rubrica.schemas import RATINGS, RUBRIC

LOWER_IS_BETTER = [name for name in RATINGS if RUBRIC[name][2] == RUBRIC[name][0]]


def sign_test(first: int, second: int) -> float | None:
    """Two-sided exact sign test on two counts; null if both are 0."""
    n, k = first + second, min(first, second)
    if n == 0:
        return None
    # The chance of exactly k heads is a quotient of whole numbers; those of fewer heads follow from it.
    term = total = math.comb(n, k) / (1 << n)
    while k and term > total * 1e-18:
        term *= k / (n - k + 1)
        total += term
        k -= 1
    return min(1.0, 2 * total)


@F.arrow_udf(DoubleType())
def _sign_test(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array([sign_test(a, b) for a, b in zip(first.to_pylist(), second.to_pylist())], pa.float64())


def compare_models_within_teachers(annotations: DataFrame) -> DataFrame:
    """Per criterion and two datasets: how the teachers who rated both rate one against the other.

    Each teacher counts once, with a mean per dataset; means are compared as fractions of
    whole numbers, so equal ones are found. Teachers are joined with their own few
    datasets, never with each other.
    """
    means = (unpivot_ratings(annotations, ["teacher_name", "dataset_name"]).where(F.col("value").isNotNull())
             .groupBy("teacher_name", "criterion", "dataset_name")
             .agg(F.sum("value").cast("decimal(19,0)").alias("total"), F.count("*").cast("decimal(19,0)").alias("n")))
    a, b = means.alias("a"), means.alias("b")
    pairs = a.join(b, F.expr("a.teacher_name = b.teacher_name and a.criterion = b.criterion and a.dataset_name < b.dataset_name"))
    lead = F.signum(F.col("a.total") * F.col("b.n") - F.col("b.total") * F.col("a.n"))
    lead = F.when(F.col("a.criterion").isin(LOWER_IS_BETTER), -lead).otherwise(lead)

    def mean(side: str):
        return F.avg(F.col(f"{side}.total").cast("double") / F.col(f"{side}.n").cast("double"))

    counted = pairs.groupBy(F.col("a.dataset_name").alias("dataset_a"), F.col("b.dataset_name").alias("dataset_b"), "a.criterion").agg(
        F.count("*").alias("teachers"), mean("a").alias("mean_a"), mean("b").alias("mean_b"),
        F.count_if(lead > 0).alias("prefer_a"), F.count_if(lead < 0).alias("prefer_b"))
    return counted.withColumn("p_value", _sign_test("prefer_a", "prefer_b"))


def feedback_next_attempt(logs: DataFrame) -> DataFrame:
    """Per feedback type: how a student's mistakes change on the next attempt at the same task.

    Attempts are in order of ``created_at``, then ``log_id``. Spellings of a type that
    differ in case or hyphens count together.
    """
    texts = logs.select("feedback_type", F.col("feedback_given").alias("feedback_text"), "student_id", "task_id", "created_at", "log_id",
                        "error_count")
    kind = F.replace(F.lower(feedback_type_expr(["feedback_type", "feedback_text"])), F.lit("-"), F.lit(" "))
    attempts = texts.select(kind.alias("feedback_type"), "student_id", "task_id", "created_at", "log_id", "error_count")
    known = F.col("task_id").isNotNull() & F.col("student_id").isNotNull()
    followed = with_following(attempts.where(known), ["created_at", "log_id"], ["student_id", "task_id"], ["error_count"], "later")
    alone = attempts.where(~known).select("feedback_type", "error_count", F.lit(None).cast("struct<error_count:int>").alias("later"))
    change = F.col("later.error_count") - F.col("error_count")
    return (followed.select("feedback_type", "error_count", "later").union(alone).groupBy("feedback_type").agg(
        F.count("*").alias("attempts"), F.count("later").alias("followed"), F.count(change).alias("compared"),
        F.count_if(change < 0).alias("fewer"), F.count_if(change == 0).alias("equal"), F.count_if(change > 0).alias("more"),
        F.avg(change).alias("mean_change")))


def rater_self_agreement(accepted: DataFrame, annotations: DataFrame) -> DataFrame:
    """Per teacher and criterion: how ratings of one item on a later day agree with the ones before.

    An item's versions are the teacher's ``accepted`` saves and the row in ``annotations``,
    in order of time; at equal times the annotation comes first. A save on the day of the
    one before it corrects that one and gives no pair.
    """
    columns = [*KEY, "timestamp", *RATINGS]
    versions = accepted.select(*columns, F.col("submission_id").alias("arrival"), F.lit(1).alias("source")).union(
        annotations.select(*columns, F.col("id").alias("arrival"), F.lit(0).alias("source")))
    versions = versions.withColumn("day", utc_day("timestamp"))
    pairs = with_following(versions, ["timestamp", "source", "arrival"], KEY, ["day", *RATINGS], "later").where("later.day <> day")
    values = F.array(*[F.struct(F.lit(r).alias("criterion"), F.col(r).alias("before"), F.col(f"later.{r}").alias("after")) for r in RATINGS])
    long = pairs.select(*KEY, F.inline(values)).where("before is not null and after is not null")
    return long.groupBy("teacher_name", "criterion").agg(
        F.count("*").alias("pairs"), F.count_distinct("dataset_name", "row_index").alias("items"),
        F.avg((F.col("before") == F.col("after")).cast("int")).alias("agreement"),
        F.avg(F.col("after") - F.col("before")).alias("mean_shift"))


def item_text_changes(items: DataFrame, snapshots: list[DataFrame]) -> DataFrame:
    """Per dataset and item id: distinct wordings of problem and feedback in the exports, in saved snapshots and in both.

    Texts are told apart by their SHA-256, so wordings are counted in one pass without
    moving the texts. Null and 'nan' are no wordings.
    """
    fields = ["problem", "feedback"]
    sides = [items.where(F.col("item_id").isNotNull()).select("dataset_name", "item_id", F.lit(True).alias("exported"),
                                                              F.array("Soal", "Generated_Feedback").alias("texts"))]
    sides += [s.where(F.col("row_index").isNotNull()).select("dataset_name", F.col("row_index").cast("string").alias("item_id"),
                                                             F.lit(False).alias("exported"),
                                                             F.array("problem", "generated_feedback").alias("texts")) for s in snapshots]
    rows = sides[0]
    for side in sides[1:]:
        rows = rows.union(side)
    wordings = (rows.select("dataset_name", "item_id", "exported", F.posexplode("texts").alias("field", "text"))
                .withColumn("text", F.sha2(F.nullif(F.col("text"), F.lit("nan")), 256))
                .groupBy("dataset_name", "item_id", "field", "text")
                .agg(F.max("exported").alias("exported"), F.max(~F.col("exported")).alias("saved")))
    counts = []
    for place, field in enumerate(fields):
        text = (F.col("field") == place) & F.col("text").isNotNull()
        counts += [F.count_if(text & F.col("exported")).alias(f"{field}_exported"), F.count_if(text & F.col("saved")).alias(f"{field}_saved"),
                   F.count_if(text).alias(f"{field}_total")]
    return wordings.groupBy("dataset_name", "item_id").agg(*counts)


def mark_bulk_ratings(accepted: DataFrame) -> DataFrame:
    """Per accepted save: the run of neighbouring saves with the same ratings and comment that it belongs to.

    Neighbours are saves of one teacher and dataset in order of ``submission_id``. Within a run,
    the place among all saves and the place among equal ones rise together, so their difference
    names the run; both are numbered across tasks, as one teacher may have much of the table.
    """
    group = ["teacher_name", "dataset_name"]
    given = F.sha2(F.to_json(F.struct(*RATINGS, "teacher_comments")), 256)  # leaves nulls out, so null equals only null
    saves = accepted.select("submission_id", *group, "row_index", "timestamp", given.alias("given"))
    order = [F.col("submission_id")]
    placed = number_rows(number_rows(saves, order, group, "place"), order, [*group, "given"], "equal_place")
    placed = placed.withColumn("run", F.col("place") - F.col("equal_place")).drop("place", "equal_place")
    run = [*group, "given", "run"]
    runs = placed.groupBy(*run).agg(
        F.min("submission_id").alias("run_start"), F.count_distinct("row_index").alias("run_items"),
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / 1e6).alias("run_seconds"))
    return placed.join(runs, run).select("submission_id", *group, "row_index", "run_start", "run_items", "run_seconds")


def feedback_word_ratings(annotations: DataFrame) -> DataFrame:
    """Per word of the rated feedback and criterion: ratings where the feedback holds the word, and all others.

    Words are runs of letters in lower case; a text holds a word or doesn't. Null and 'nan' are no
    texts. Ratings are added up per text first, so a text is split into words once.
    """
    def sums(n: str, total: str) -> list:
        return [F.struct(F.lit(r).alias("criterion"), F.col(f"{n}_{r}").alias("n"), F.col(f"{total}_{r}").alias("total")) for r in RATINGS]

    texts = (annotations.where("generated_feedback <> 'nan'").groupBy("generated_feedback")
             .agg(*[F.count(r).alias(f"n_{r}") for r in RATINGS], *[F.coalesce(F.sum(r), F.lit(0)).alias(f"total_{r}") for r in RATINGS]))
    counts = [c for c in texts.columns if c != "generated_feedback"]
    letters = F.regexp_extract_all("generated_feedback", F.lit(r"\p{L}+"), 0)
    per_word = (texts.select(F.explode(F.array_distinct(F.transform(letters, F.lower))).alias("word"), *counts)
                .groupBy("word").agg(*[F.sum(c).alias(c) for c in counts]))
    per_word = per_word.select("word", F.inline(F.array(*sums("n", "total")))).where("n > 0")
    everything = (texts.agg(*[F.sum(c).alias(c) for c in counts]).select(F.inline(F.array(*sums("n", "total"))))
                  .select("criterion", F.col("n").alias("all_n"), F.col("total").alias("all_total")))
    others = F.col("all_n") - F.col("n")
    return per_word.join(F.broadcast(everything), "criterion").select(  # one row per criterion
        "word", "criterion", F.col("n").alias("ratings"), (F.col("total") / F.col("n")).alias("mean"),
        others.alias("other_ratings"), F.try_divide(F.col("all_total") - F.col("total"), others).alias("other_mean"))


def estimate_full_dataset_ratings(items: DataFrame, sample: DataFrame, annotations: DataFrame) -> DataFrame:
    """Per dataset and criterion: the mean rating to expect if every item were rated.

    The ``sample`` holds equally many items of every feedback type, so each type's mean counts by the
    type's share of all ``items``. ``covered`` is the share of items whose type has a rated item. An id
    that the sample lists twice stands for its first row.
    """
    stratum = ["dataset_name", "Final_Feedback_Type"]
    sizes = items.where("Final_Feedback_Type is not null").groupBy(*stratum).agg(F.count("*").alias("size"))
    totals = sizes.groupBy("dataset_name").agg(F.sum("size").alias("all_items"))
    sampled = (sample.where("item_id is not null").groupBy("dataset_name", "item_id")
               .agg(F.min_by("Final_Feedback_Type", "source_row").alias("Final_Feedback_Type")))
    rated = annotations.withColumn("item_id", F.col("row_index").cast("string")).join(sampled, ["dataset_name", "item_id"])
    scores = (unpivot_ratings(rated, [*stratum, "item_id"]).where("value is not null")
              .groupBy(*stratum, "item_id", "criterion").agg(F.avg("value").alias("score"))
              .groupBy(*stratum, "criterion").agg(F.avg("score").alias("score"), F.count("*").alias("items")))
    return (scores.join(sizes, stratum).groupBy("dataset_name", "criterion")
            .agg(F.sum("items").alias("items"), (F.sum(F.col("size") * F.col("score")) / F.sum("size")).alias("estimate"),
                 F.sum("size").alias("size"))
            .join(totals, "dataset_name")
            .select("dataset_name", "criterion", "items", "estimate", (F.col("size") / F.col("all_items")).alias("covered")))
