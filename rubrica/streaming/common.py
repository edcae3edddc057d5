"""Shared pieces of the streaming jobs, none of which keeps state in its stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rubrica.schemas import TABLES


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder as a stream with the table's declared schema (oldest files first)."""
    reader = spark.readStream.schema(TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
