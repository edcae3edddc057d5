"""Dealing out groups of any size to tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubrica.llm.storage import written


def in_tiles(members: DataFrame, group: str, weight: str, capacity: int) -> DataFrame:
    """``members`` (with an ``id``) with ``tile`` and ``block``, so that any two of a group meet in some tile.

    A tile holds about ``capacity`` of ``weight``: many small groups whole, or two blocks
    of a group that is larger than that. Members of a cut group appear once per block.
    """
    sizes = members.groupBy(group).agg(F.sum(weight).alias("group_weight"))
    large = written(sizes.where(F.col("group_weight") > capacity), "large_groups")
    tiles = int((members.agg(F.sum(weight)).first()[0] or 0) // capacity) + 1
    first, last = F.least("block", "other"), F.greatest("block", "other")
    return (members.join(large, group, "left")
            .withColumn("blocks", F.coalesce(F.ceil(F.col("group_weight") / capacity), F.lit(1)).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("tile", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(group), F.lit(tiles)))
                        .otherwise(F.xxhash64(group, first, last)))
            .drop("blocks", "other", "group_weight"))
