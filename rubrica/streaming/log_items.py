"""Student Raw items built continuously from arriving tutoring logs.

Logs arrive in log_id order. Each micro-batch is joined to the (static) task
solutions and numbered locally; the numbers are shifted by the count of items
already issued, which is the sum of the row counts recorded with the committed
batches. A batch commits as one version of the item table, keyed by its batch
id, so a replay after a failure finds its commit and does nothing, and a
restart continues the numbering without a gap or a repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rubrica.operators.items import build_items_from_logs, join_logs_tasks
from rubrica.schemas import ITEM_COLUMNS
from rubrica.sources.versioned import VersionedTable

ITEM_TABLE_COLUMNS = ["item_number", *ITEM_COLUMNS]


def append_log_batch(table: VersionedTable, logs: DataFrame, tasks: DataFrame, batch_id: int) -> None:
    """Number one batch of logs after the items already issued and commit it."""
    if table.has(batch_id):
        return
    issued = table.committed_rows(before=batch_id)
    items = build_items_from_logs(join_logs_tasks(logs, tasks))
    shifted = items.withColumn("item_number", F.col("item_number") + F.lit(issued)) \
        .withColumn("No", F.col("item_number").cast("string"))
    table.write(shifted.select(*ITEM_TABLE_COLUMNS), batch_id, count_rows=True)


def start(spark: SparkSession, logs_stream: DataFrame, tasks: DataFrame, table_root: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the input is consumed."""
    table = VersionedTable(spark, table_root)
    writer = (logs_stream.writeStream
              .foreachBatch(lambda df, batch_id: append_log_batch(table, df, tasks, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_items(spark: SparkSession, table_root: str) -> DataFrame:
    """All items issued so far (nine string columns)."""
    paths = VersionedTable(spark, table_root).committed_paths()
    if not paths:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ITEM_COLUMNS))
    return spark.read.parquet(*paths).select(*ITEM_COLUMNS)
