"""Broadcast joins of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size of a side that is broadcast.
BROADCAST_BYTES = 64 << 20


def size_in_bytes(df: DataFrame) -> int:
    """About the memory the rows take: their length as text and eight bytes per field."""
    row = F.octet_length(F.to_json(F.struct("*"))) + 8 * len(df.columns)
    return df.agg(F.sum(row.cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its measured size allows it.

    Use it for sides that are cheap to read again (a written table, a checkpoint);
    otherwise leave the choice to Spark, which broadcasts on measured shuffle sizes.
    """
    return F.broadcast(df) if size_in_bytes(df) <= max_bytes else df
