"""Parquet inputs, read with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rubrica.schemas import TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: a ``name.parquet`` file or folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema (column pruning and
    filter pushdown reach the Parquet scan because the plan stays declarative)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the input tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
