"""Rating saves applied continuously to the annotations table.

Every micro-batch is cleaned and validated like a batch ingest. Rejected saves go to
a quarantine table. Of the accepted ones, each key's winning save is written as a
change to the starting annotations. Both commit as one version per batch id: a
replayed batch finds its commit and does nothing, and a restart resumes from the
checkpointed offsets.

Which save wins depends on submission ids alone, so batch boundaries, older saves and
redeliveries make no difference, and the stream needs no state to drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rubrica.operators.annotations import (batch_winners, clean_submissions, merge_winners, replace_rows,
                                            violations_expr)
from rubrica.schemas import ANNOTATION_COLUMNS
from rubrica.sources.folded import FOLD_EVERY, FoldedTable


class RatingTables:
    """The winning saves and the quarantine below one folder. A stream keeps one object for all its batches."""

    def __init__(self, spark: SparkSession, root: str, fold_every: int = FOLD_EVERY):
        self.winners = FoldedTable(spark, f"{root}/winners", merge_winners, fold_every)
        self.quarantine = FoldedTable(spark, f"{root}/quarantine", lambda saves: saves.dropDuplicates(["submission_id"]),
                                      fold_every)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        checked = clean_submissions(batch).withColumn("violations", violations_expr()).persist()
        self.quarantine.add(checked.where(F.size("violations") > 0), batch_id)
        self.winners.add(batch_winners(checked.where(F.size("violations") == 0)), batch_id)
        checked.unpersist()


def start(spark: SparkSession, submissions_stream: DataFrame, root: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    tables = RatingTables(spark, root)
    writer = submissions_stream.writeStream.foreachBatch(tables.apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_annotations(spark: SparkSession, root: str, start_snapshot: DataFrame) -> DataFrame:
    """The current annotations table (the starting snapshot until a batch commits)."""
    winners = RatingTables(spark, root).winners.read()
    return start_snapshot.select(*ANNOTATION_COLUMNS) if winners is None else replace_rows(start_snapshot, winners)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """Rejected saves with their violations, each once."""
    return RatingTables(spark, root).quarantine.read()
