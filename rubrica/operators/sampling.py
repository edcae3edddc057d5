"""Reproducible balanced sampling of review items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_SIZE = 10
SEED = 42


def sample_rank_key(seed: int, key: str | Column) -> Column:
    """Lower-case hex md5 of '<seed>:<key>' -- the order in which rows enter the sample."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def stratified_sample(df: DataFrame, strata: list[str], key: str, n: int = SAMPLE_SIZE, seed: int = SEED,
                      rank: str = "rank") -> DataFrame:
    """Keep up to ``n`` rows per stratum, without replacement, reproducibly for ``seed``.

    Rows with a null in a stratum column are dropped. Within a stratum rows are
    ranked by the md5 key, then by ``key``; the ``rank <= n`` filter lets Spark
    cut every stratum to ``n`` rows on the map side (WindowGroupLimit) before the
    shuffle, so a huge stratum never reaches one task whole.
    """
    present = F.lit(True)
    for s in strata:
        present = present & F.col(s).isNotNull()
    kept = df.where(present)
    w = Window.partitionBy(*strata).orderBy(sample_rank_key(seed, key), F.col(key))
    return kept.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
