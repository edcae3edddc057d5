"""Gap-free numbering of tables and groups of any size.

A plain ``row_number()`` sorts a whole group in one task. Here the rows are
range-partitioned by group and order, written once, and numbered from their place
in their partition. What is added to that place comes from a table with one row per
partition and group, however sparse or dense the ordering values are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubrica.operators.joins import broadcast_if_small
from rubrica.session import written_once

# monotonically_increasing_id() holds the partition above this bit and the place in it below.
PARTITION_BIT = 33


def number_rows(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (), out: str = "seq") -> DataFrame:
    """Add ``out``: the 1-based position of each row by ``order``, within ``group`` if given.

    Null is a group like any other. Rows that ``order`` leaves tied get any order, fixed from here on.
    """
    placed = written_once(df.orderBy(*group, *order).withColumn("_place", F.monotonically_increasing_id()), "numbered_rows")
    part = F.shiftright("_place", PARTITION_BIT)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_part"), *group).agg(F.count("*").alias("_rows"), F.min("_place").alias("_start"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
              .select("_part", "_start", "_before", *[F.col(g).alias(f"_of_{g}") for g in group]))
    same = part == F.col("_part")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return (placed.join(broadcast_if_small(starts), same)
            .withColumn(out, F.col("_before") + F.col("_place") - F.col("_start") + 1).select(*df.columns, out))


def with_following(df: DataFrame, order: Sequence[str], group: Sequence[str], values: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the ``values`` of the next row by ``order`` within ``group``, as a struct; null after the last.

    A window would sort a whole group in one task. Here rows are numbered across tasks and
    joined by number, so one group may hold much of the table. ``group`` must not be null.
    """
    numbered = number_rows(df, [F.col(c) for c in order], group, out="_number")
    following = numbered.select(*group, (F.col("_number") - 1).alias("_number"), F.struct(*values).alias(out))
    return numbered.join(following, [*group, "_number"], "left").drop("_number")
