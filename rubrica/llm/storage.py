"""Intermediate tables of the operators, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rubrica.session import new_output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder below the checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor rereads files instead of
    repeating the work, and values that depend on the task attempt (row numbers)
    are fixed from here on.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
