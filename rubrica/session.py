"""Session helpers: a tuned SparkSession and the shared folder jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed join
    # partitions, and turn a sort-merge join into a broadcast join when the
    # measured size of one side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Scan splits of at most 128 MB keep a task's input well inside executor memory.
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Texts reach 50,000+ characters; smaller Arrow batches bound Python worker memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "rubrica",
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a SparkSession with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data: about the largest shuffle input divided by 128-256 MB (for example
    8,000 for 1 TB of shuffled text). AQE coalesces partitions that turn out
    small, so erring on the high side is cheap; too few partitions spill.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write (snapshots, samples, checkpoints).

    It is the cluster's checkpoint folder: ``SparkContext.getCheckpointDir()`` or
    the ``spark.checkpoint.dir`` setting. Only a local-mode session without
    one gets a fresh private folder, so that tests and single-machine runs work;
    on a cluster an unset checkpoint folder is an error, because a machine-local
    folder is not visible to executors and does not survive their loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running rubrica jobs")
    folder = tempfile.mkdtemp(prefix="rubrica-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the work folder for one run of a job."""
    return os.path.join(work_dir(spark), name, uuid.uuid4().hex)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the work folder and read it back.

    Later steps read the files instead of repeating the work, and values that depend
    on the partitioning are fixed.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = 192 * 1024 * 1024, minimum: int = 8) -> int:
    """Shuffle partitions that give each task about ``target_bytes`` of shuffle input."""
    return max(minimum, -(-shuffle_bytes // target_bytes))
