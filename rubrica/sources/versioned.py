"""A folder of immutable table versions with a small commit log.

Each version is written to its own fresh folder; only after the write finished
is a one-row record (version, path, rows) appended to ``<root>/_commits``. A
reader takes the newest committed version, so a crash in the middle of a write
leaves an uncommitted folder that nobody reads, and the version being read is
never overwritten. Streaming jobs use the micro-batch id as the version, which
makes a replayed batch a no-op once it committed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "version long, path string, rows long"


class VersionedTable:
    """One writer's view of a versioned table. The commit list is read once; the writer's
    own commits are added to it, so a long-lived writer never reads it again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits_path = os.path.join(root, "_commits")
        self._state: list[tuple[int, str, int]] | None = None

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def state(self) -> list[tuple[int, str, int]]:
        """(version, path, rows) per committed version, oldest first; one record per version.

        It holds one entry per commit, not per row, so it fits on the driver.
        """
        if self._state is None:
            rows = (self.commits().groupBy("version")
                    .agg(F.min("path").alias("path"), F.min("rows").alias("rows"))
                    .orderBy("version").collect())
            self._state = [(r.version, r.path, r.rows) for r in rows]
        return self._state

    def latest(self, before: int | None = None) -> tuple[int, str] | None:
        """(version, path) of the newest committed version, optionally below ``before``."""
        found = [(v, p) for v, p, _ in self.state() if before is None or v < before]
        return found[-1] if found else None

    def has(self, version: int) -> bool:
        return any(v == version for v, _, _ in self.state())

    def committed_paths(self, before: int | None = None) -> list[str]:
        """Paths of all committed versions (one per version), oldest first."""
        return [p for v, p, _ in self.state() if before is None or v < before]

    def committed_rows(self, before: int | None = None) -> int:
        return sum(max(r, 0) for v, _, r in self.state() if before is None or v < before)

    def write(self, df: DataFrame, version: int, partition_by: list[str] | None = None,
              count_rows: bool = False) -> str:
        """Write ``df`` as ``version`` into a fresh folder, then record the commit.

        With ``count_rows`` the commit also records how many rows the version
        holds (read back from the written files); otherwise rows is -1.
        """
        path = os.path.join(self.root, "data", f"v{version:012d}-{uuid.uuid4().hex}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = self.spark.read.parquet(path).count() if count_rows else -1
        record = self.spark.createDataFrame([(version, path, rows)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.commits_path)
        if self._state is not None:
            self._state = sorted([*self._state, (version, path, rows)])
        return path

    def read(self, path: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
