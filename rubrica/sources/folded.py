"""Keyed rows that arrive in batches and are combined when they are read."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rubrica.sources.versioned import VersionedTable

# Batches that a reader combines at most, besides the folded ones.
FOLD_EVERY = 50


class FoldedTable:
    """A table of changes, one version per batch, with ``combine`` to merge the rows of each key.

    ``combine`` returns the columns it is given, and the order and grouping of batches
    must not matter to it. A batch is written by itself, so it costs what its own rows
    cost. After ``fold_every`` batches all changes so far are combined into one file
    set, which keeps reading cheap. Older files stay as they are, for readers that have
    them open.
    """

    def __init__(self, spark: SparkSession, root: str, combine: Callable[[DataFrame], DataFrame],
                 fold_every: int = FOLD_EVERY):
        self.spark, self.combine, self.fold_every = spark, combine, fold_every
        self.changes = VersionedTable(spark, os.path.join(root, "changes"))
        self.folded = VersionedTable(spark, os.path.join(root, "folded"))

    def paths(self) -> list[str]:
        """What a reader combines: the newest folded version and the changes after it."""
        version, path = self.folded.latest() or (None, None)
        later = [p for v, p, _ in self.changes.state() if version is None or v > version]
        return [path, *later] if path else later

    def add(self, batch: DataFrame, version: int) -> None:
        """Commit ``batch``; a version that was committed before changes nothing."""
        if not self.changes.has(version):
            self.changes.write(batch, version)
        if len(self.paths()) > self.fold_every and not self.folded.has(version):
            self.folded.write(self.read(), version)

    def read(self) -> DataFrame | None:
        """One row per key, or None before the first batch."""
        paths = self.paths()
        return self.combine(self.spark.read.parquet(*paths)) if paths else None
