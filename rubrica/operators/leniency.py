"""Item scores with the teachers' leniency taken out, by least squares.

A rating is taken as the item's score plus the teacher's leniency. With each score
written as a mean, only the leniencies are unknown. They are found by conjugate
gradients: a step sends one number per teacher to the ratings and adds up what comes
back, so the work is a few passes over the ratings, however many items there are. The
ratings are partitioned by item once and stay so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rubrica.operators.annotations import unpivot_ratings
from rubrica.operators.joins import BROADCAST_BYTES, size_in_bytes
from rubrica.session import work_dir

ITEM = ["dataset_name", "row_index", "criterion"]
TEACHER = ["criterion", "teacher_name"]
# Steps go on until the squares of what is left to explain have shrunk to this share.
TOLERANCE = 1e-18


def _of_item() -> WindowSpec:
    return Window.partitionBy(*ITEM)


def _beside(ratings: DataFrame, teachers: DataFrame, few: bool) -> DataFrame:
    """Every rating with the columns of its teacher."""
    return ratings.join(F.broadcast(teachers) if few else teachers, TEACHER)


def _per_criterion(teachers: DataFrame, value: Column) -> dict[str, float]:
    """Sums of ``value``, one for each of the six criteria."""
    return {r["criterion"]: r["total"] for r in teachers.groupBy("criterion").agg(F.sum(value).alias("total")).collect()}


def _quotient(above: dict[str, float], below: dict[str, float]) -> Column:
    """The quotient of two sums for a row's criterion; 0 where nothing is left to explain."""
    out = F.lit(0.0)
    for criterion, value in above.items():
        if below[criterion] > 0:
            out = F.when(F.col("criterion") == criterion, F.lit(value / below[criterion])).otherwise(out)
    return out


def _leniencies(ratings: DataFrame, few: bool) -> DataFrame:
    """criterion, teacher_name, leniency. Among linked teachers leniencies sum to 0, each counted once per rating:
    they start at 0 and every step keeps that sum."""
    state = ratings.groupBy(*TEACHER).agg(
        F.sum("n").alias("weight"), F.lit(0.0).alias("leniency"),
        F.sum(F.col("total") - F.col("n") * F.col("item_total") / F.col("item_n")).alias("rest"))
    state = state.withColumn("step", F.col("rest") / F.col("weight")).checkpoint()
    squares = F.col("rest") * F.col("rest") / F.col("weight")
    left = first = _per_criterion(state, squares)
    while any(left[c] > TOLERANCE * max(first[c], 1.0) for c in left):
        item_mean = F.sum(F.col("n") * F.col("step")).over(_of_item()) / F.col("item_n")
        shared = (_beside(ratings, state.select(*TEACHER, "step"), few).withColumn("item_mean", item_mean)
                  .groupBy(*TEACHER).agg(F.sum(F.col("n") * F.col("item_mean")).alias("shared")))
        state = (state.join(shared, TEACHER)
                 .withColumn("explained", F.col("weight") * F.col("step") - F.col("shared")).drop("shared").checkpoint())
        length = _quotient(left, _per_criterion(state, F.col("step") * F.col("explained")))
        state = (state.withColumn("leniency", F.col("leniency") + length * F.col("step"))
                 .withColumn("rest", F.col("rest") - length * F.col("explained")).drop("explained"))
        before, left = left, _per_criterion(state, squares)
        state = state.withColumn("step", F.col("rest") / F.col("weight") + _quotient(left, before) * F.col("step"))
    return state.select(*TEACHER, "leniency")


def _groups(ratings: DataFrame, few: bool) -> DataFrame:
    """criterion, teacher_name and group_teacher, the first name among the teachers linked by items."""
    state = ratings.select(*TEACHER, F.col("teacher_name").alias("group_teacher")).distinct().checkpoint()
    changed = True
    while changed:
        seen = (_beside(ratings, state, few).withColumn("seen", F.min("group_teacher").over(_of_item()))
                .groupBy(*TEACHER).agg(F.min("seen").alias("seen")))
        # A teacher also takes over the name that the first teacher seen has found, so long chains close quickly.
        beyond = seen.select("criterion", F.col("teacher_name").alias("seen"), F.col("seen").alias("beyond"))
        found = (state.join(seen, TEACHER).join(beyond, ["criterion", "seen"])
                 .select(*TEACHER, F.col("group_teacher").alias("before"), F.least("seen", "beyond").alias("group_teacher")).checkpoint())
        changed = not found.where("before <> group_teacher").isEmpty()
        state = found.drop("before")
    return state


def teacher_adjusted_item_scores(annotations: DataFrame) -> DataFrame:
    """Per item and criterion: number of ratings, adjusted score and the group in which scores compare.

    Null ratings take no part. An item and its teachers are linked, so all teachers of
    an item are in one group. Where a group has one teacher, scores are plain means.
    """
    work_dir(annotations.sparkSession)
    ratings = (unpivot_ratings(annotations, ["dataset_name", "row_index", "teacher_name"]).where("value is not null")
               .repartition(*ITEM).groupBy(*ITEM, "teacher_name").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
               .withColumn("item_n", F.sum("n").over(_of_item())).withColumn("item_total", F.sum("total").over(_of_item())).checkpoint())
    few = 2 * size_in_bytes(ratings.select(*TEACHER).distinct()) <= BROADCAST_BYTES
    teachers = _leniencies(ratings, few).join(_groups(ratings, few), TEACHER)
    return _beside(ratings, teachers, few).groupBy("dataset_name", "row_index", "criterion").agg(
        F.sum("n").alias("ratings"), (F.sum(F.col("total") - F.col("n") * F.col("leniency")) / F.sum("n")).alias("score"),
        F.min("group_teacher").alias("group_teacher"))
