"""Spreading CPU-heavy per-row work over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

PARTITIONS_PER_CORE = 2


def spread(df: DataFrame, per_core: int = PARTITIONS_PER_CORE) -> DataFrame:
    """Redistribute rows round-robin when the input is read by fewer tasks than there are cores.

    A Parquet row group is read by a single task, so a table stored as a few
    row groups runs its text repair or tokenising on a few cores, and one long
    text holds up its whole task. When the scan has fewer input files than the
    cluster has cores, the rows are spread over ``per_core`` partitions per core
    (one shuffle of the raw rows, small next to ~50 regex passes per text).
    Large inputs with at least one file per core are left as they are, so they
    pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= cores:
        return df
    return df.repartition(cores * per_core)
