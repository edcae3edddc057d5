"""Live per-teacher, per-dataset counts of accepted rating saves.

Each micro-batch is validated like a batch ingest and written as counts per teacher,
dataset and row; readers add the counts up. A save that is delivered again, however
late, counts once: the ids of all saves are kept in files by ranges of ids, and a batch
is compared with the ranges it touches. Ids grow with arrival, so these are few. The
stream itself keeps no state, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rubrica.operators.annotations import clean_submissions, violations_expr
from rubrica.sources.folded import FOLD_EVERY, FoldedTable

KEY = ["teacher_name", "dataset_name", "row_index"]
RANGE_IDS = 1_000_000  # submission ids that share a folder


def first_deliveries(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The saves of ``batch`` that no earlier batch delivered, each once; their ids are kept below ``root``."""
    spark, folder = batch.sparkSession, f"{root}/delivered"
    saves = batch.dropDuplicates(["submission_id"])
    ids = saves.select("submission_id", F.floor(F.col("submission_id") / RANGE_IDS).alias("ids"), F.lit(batch_id).cast("long").alias("batch"))
    ids.write.mode("append").partitionBy("ids", "batch").parquet(folder)
    touched = [f"{folder}/ids={r['ids']}" for r in ids.select("ids").distinct().collect()]
    if not touched:
        return saves
    delivered = spark.read.schema("submission_id long, ids long, batch long").option("basePath", folder).parquet(*touched)
    # A replayed batch finds its own ids there, which must not count against it.
    return saves.join(delivered.where(F.col("batch") < batch_id).select("submission_id"), "submission_id", "left_anti")


def count_saves(batch: DataFrame) -> DataFrame:
    """Accepted saves of one batch (already free of redeliveries) per key."""
    accepted = clean_submissions(batch).where(F.size(violations_expr()) == 0)
    return accepted.groupBy(*KEY).agg(F.count("*").alias("saves"), F.max("timestamp").alias("last_save"),
                                      F.max("submission_id").alias("last_submission_id"))


def add_counts(counts: DataFrame) -> DataFrame:
    """One row per key from the counts of several batches."""
    return counts.groupBy(*KEY).agg(F.sum("saves").alias("saves"), F.max("last_save").alias("last_save"),
                                    F.max("last_submission_id").alias("last_submission_id"))


def counts_table(spark: SparkSession, root: str, fold_every: int = FOLD_EVERY) -> FoldedTable:
    return FoldedTable(spark, f"{root}/counts", add_counts, fold_every)


def start(spark: SparkSession, submissions_stream: DataFrame, root: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    table = counts_table(spark, root)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(count_saves(first_deliveries(batch, root, batch_id)), batch_id)

    writer = submissions_stream.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per teacher and dataset: saves, rated items, last save time and submission."""
    counts = counts_table(spark, root).read()
    if counts is None:
        return spark.createDataFrame([], "teacher_name string, dataset_name string, saves long, rated_items long, "
                                         "last_save timestamp, last_submission_id long")
    return counts.groupBy("teacher_name", "dataset_name").agg(
        F.sum("saves").alias("saves"), F.count("*").alias("rated_items"), F.max("last_save").alias("last_save"),
        F.max("last_submission_id").alias("last_submission_id"))
