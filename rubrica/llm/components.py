"""Connected components of a link table by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubrica.llm.storage import written


def with_smallest(df: DataFrame, by: str | list[str], value: str, into: str, at_least: int = 1) -> DataFrame:
    """``df`` with the smallest ``value`` among the rows that share ``by``; groups of fewer rows are left out.

    The minima are counted before they are shuffled and dealt out anew before the
    join, so that Spark can split a group that holds much of the table.
    """
    keys = [by] if isinstance(by, str) else by
    smallest = (df.groupBy(*keys).agg(F.min(value).alias(into), F.count("*").alias("group_size"))
                .where(F.col("group_size") >= at_least).drop("group_size").repartition(*keys, into))
    return df.join(smallest, keys)


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Component (smallest id reachable) of every id in ``links`` (a, b); one row per id.

    Large-star links the larger neighbours of each id to its smallest neighbour,
    small-star the smaller ones; both keep the components. They alternate until every
    id hangs on the smallest id of its component.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "component_links")
    before = None
    while (now := _digest(links)) != before:
        before = now
        around = with_smallest(links.union(links.select("b", "a")), "a", "b", "smallest")
        large = around.where("b > a").select(F.col("b").alias("a"), F.least("a", "smallest").alias("b")).distinct()
        below = with_smallest(large, "a", "b", "smallest")
        small = below.select("a", F.col("smallest").alias("b")).union(below.select(F.col("b").alias("a"), "smallest"))
        links = written(small.where("a <> b").distinct(), "component_links")
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return ends.union(links.select(F.col("b").alias("id"), "b").distinct())


def link_forest(pairs, size: int) -> list[int]:
    """The smallest member reachable for 0..size-1, given an iterator that is told what is joined so far.

    ``pairs`` is a function of the root finder; it yields confirmed links.
    """
    parent = list(range(size))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, j in pairs(root):
        i, j = sorted((root(i), root(j)))
        parent[j] = i
    return [root(i) for i in range(size)]
