"""Saved ratings found again by the texts they were given for, after items got other numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATED = ["problem", "student_answer", "generated_feedback"]
EXPORTED = ["Soal", "Jawaban_Salah", "Generated_Feedback"]


def _digest(columns: list[str]) -> Column:
    """One value for the texts that were rated; null and 'nan' are the same missing text."""
    return F.sha2(F.to_json(F.array(*[F.coalesce(F.nullif(F.col(c), F.lit("nan")), F.lit("nan")) for c in columns])), 256)


def relink(annotations: DataFrame, items: DataFrame) -> DataFrame:
    """``annotations`` with ``status`` and ``new_row_index``, by the items that hold their texts now.

    'kept' if the item of that number still has the texts, 'moved' if exactly one other
    number has them, 'ambiguous' if several do and 'lost' if none does. Where ratings of
    one teacher and dataset end at one number, one stays (kept before moved, then the
    latest, then the largest id) and the others are 'replaced'. Only texts' digests are
    moved and compared; the correct answer isn't, as solutions get revised.
    """
    known = items.select("dataset_name", F.when(F.col("item_id").rlike("^-?[0-9]+$"), F.col("item_id").try_cast("long")).alias("number"),
                         _digest(EXPORTED).alias("digest")).where(F.col("number").isNotNull()).distinct()
    places = known.groupBy("dataset_name", "digest").agg(F.count("*").alias("_places"), F.min("number").alias("_place"))
    same = known.select("dataset_name", "digest", F.col("number").alias("row_index"), F.lit(True).alias("_same"))
    found = (annotations.withColumn("digest", _digest(RATED)).join(places, ["dataset_name", "digest"], "left")
             .join(same, ["dataset_name", "digest", "row_index"], "left"))
    status = (F.when(F.col("_same"), "kept").when(F.col("_places") == 1, "moved").when(F.col("_places") > 1, "ambiguous").otherwise("lost"))
    found = found.withColumn("status", status).withColumn("new_row_index", F.when(F.col("status") == "kept", F.col("row_index"))
                                                          .when(F.col("status") == "moved", F.col("_place")))
    first = F.struct(F.col("status") == "kept", "timestamp", "id")
    stays = (found.where(F.col("new_row_index").isNotNull()).groupBy("teacher_name", "dataset_name", "new_row_index")
             .agg(F.max_by("id", first).alias("id")).select("id", F.lit(True).alias("_stays")))
    found = found.join(stays, "id", "left")
    replaced = F.col("new_row_index").isNotNull() & F.col("_stays").isNull()
    return found.select(*annotations.columns, F.when(replaced, "replaced").otherwise(F.col("status")).alias("status"),
                        F.when(~replaced, F.col("new_row_index")).alias("new_row_index"))
