"""Materialised intermediate tables.

Some tables feed many jobs (the Student Raw items, the review sample). They are
written once per session into the shared work folder and read back, which cuts
the lineage (a lost executor recomputes from the written files, not from the
raw logs) and gives later joins a table whose size is known.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubrica.session import new_output_dir

_written: dict[tuple, str] = {}


def inputs_version(spark: SparkSession, base: str) -> tuple:
    """What tells one state of the input tables from another: number, names, sizes and times of their files."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(base))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(mark)).first())


def materialize(spark: SparkSession, name: str, key: tuple, build: Callable[[], DataFrame],
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``build()`` into a fresh folder and read it back, once per name, key and state of the inputs.

    ``key`` starts with the folder of input tables.
    """
    memo_key = (name, *key, inputs_version(spark, key[0]))
    found = _written.get(memo_key)
    if found is None:
        path = new_output_dir(spark, name)
        df = build()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        found = _written[memo_key] = (path, df.schema)
    path, schema = found
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def clear() -> None:
    """Forget written tables so the next job rebuilds them (used when timing jobs)."""
    _written.clear()
