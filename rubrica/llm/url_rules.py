"""Allow and block rules for URLs, looked up in a cascade of Bloom filters.

A URL matches a rule by one of a few keys (a domain of its host with the start of
its path). The first filter of a cascade holds the listed keys; the next one holds
the keys of the corpus that pass it by mistake; the next one the listed keys that
pass that; and so on until no mistake is left. As the cascade is built against
every key that the corpus has, its answers for the corpus are exact, and looking
them up takes no join: each task carries filters whose size follows the rule list.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubrica.llm.storage import written

HASHES = 7
MOST_FILTER_WORDS = 16 << 20  # 128 MB per filter, for about 100 million listed keys
STEP = 0x9E3779B97F4A7C15
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, rules: DataFrame) -> Column:
    """The keys by which a URL can match a rule, longest first.

    Only as many domain levels and path lengths are tried as the rules have.
    """
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("levels"), F.length("path").alias("length")).distinct()
    keys = [F.when((F.length(path) >= length) & (F.length(host) > 0) & (F.size(F.split(host, r"\.")) >= levels),
                   F.concat(F.substring_index(host, ".", -levels), F.substring(path, 1, length)))
            for levels, length in sorted(map(tuple, shapes.collect()))]
    by_length = F.transform(F.array_compact(F.array(*keys)), lambda k: F.struct(F.length(k).alias("n"), k.alias("key")))
    return F.transform(F.sort_array(by_length, asc=False), lambda x: x["key"])


def key_hashes(key: Column) -> Column:
    """Two independent 64-bit hashes of a key."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(key, F.lit(1)).alias("b"))


def _positions(a: np.ndarray, b: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of a filter that a key sets, one row per key; every level mixes the hashes anew."""
    steps = np.arange(HASHES, dtype=np.uint64)[None, :] + np.uint64(level * HASHES + 1)
    mixed = a.view(np.uint64)[:, None] + steps * (b.view(np.uint64)[:, None] | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(STEP)
    return (mixed >> np.uint64(11)) % np.uint64(bits)


def in_cascade(filters: Sequence[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first level that turns it away decides."""
    listed = np.full(len(a), len(filters) % 2 == 1)
    open_ = np.arange(len(a))
    for level, words in enumerate(filters):
        at = _positions(a[open_], b[open_], level, 64 * len(words))
        passes = ((words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)
        listed[open_[~passes]] = level % 2 == 1
        open_ = open_[passes]
    return listed


def _filter_of(keys: DataFrame, level: int, words: int) -> np.ndarray:
    """A Bloom filter of all keys, as 64-bit words. Tasks set bits; only the words come to the driver."""
    @F.arrow_udf("array<long>")
    def positions(a: pa.Array, b: pa.Array) -> pa.Array:
        at = _positions(a.to_numpy(zero_copy_only=False), b.to_numpy(zero_copy_only=False), level, 64 * words)
        return pa.array(list(at.astype(np.int64)), pa.list_(pa.int64()))

    bit = F.explode(positions("a", "b")).alias("bit")
    rows = (keys.select(bit).groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).collect())
    out = np.zeros(words, dtype=np.uint64)
    for row in rows:
        out[row["word"]] = row["bits"] & 0xFFFFFFFFFFFFFFFF
    return out


def build_cascade(listed: DataFrame, others: DataFrame) -> list[np.ndarray]:
    """Filters that tell ``listed`` keys from ``others``, both (a, b) hash pairs.

    The first filter lets about as many other keys through as there are listed ones,
    so all filters together grow with the list and only with the logarithm of the corpus.
    """
    filters: list[np.ndarray] = []
    n_listed = listed.count()
    n_others = others.agg(F.approx_count_distinct("a")).first()[0]
    inside, outside = listed, others
    for level in count():
        n = n_listed if level == 0 else inside.count()
        if n == 0 and level:
            return filters
        mistakes = min(0.5, n_listed / max(n_others, 1)) if level == 0 else 0.5
        words = int(n * HASHES / -np.log1p(-(max(mistakes, 1e-12) ** (1 / HASHES))) / 64) + 1
        if words > MOST_FILTER_WORDS:
            raise ValueError(f"{n} keys need more than {MOST_FILTER_WORDS} filter words; split the rule list")
        filters.append(_filter_of(inside, level, words))
        if level > 60:
            raise ValueError("two different keys have the same hashes")
        passing = outside.where(_passes(filters[-1], level)("a", "b")).distinct()
        inside, outside = written(passing, "cascade_level"), inside


def _passes(words: np.ndarray, level: int):
    """A column function: whether keys pass the filter of one level."""
    @F.arrow_udf("boolean")
    def passes(a: pa.Array, b: pa.Array) -> pa.Array:
        at = _positions(a.to_numpy(zero_copy_only=False), b.to_numpy(zero_copy_only=False), level, 64 * len(words))
        hit = (words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)
        return pa.array(hit.all(axis=1))

    return passes


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with a struct ``judged``: host, path, rule and verdict of each URL.

    ``rules`` has host, path and verdict (allow or block) and fits in memory as a list
    of keys does. The longest matching rule decides; without one the rule is null and
    the verdict is ``otherwise``. Null URLs and URLs without a host match no rule. A host
    and path that is both allowed and blocked is blocked.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    host, path = host_and_path(F.col(url))
    parts = pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path")))
    keys = rule_keys(F.col("judged.host"), F.col("judged.path"), rules)
    listed = rules.select(key_hashes(F.concat("host", "path")).alias("h"), "verdict").select("h.*", "verdict")
    corpus = (parts.select(F.explode(keys).alias("key")).select(key_hashes(F.col("key")).alias("h")).select("h.*")
              .join(F.broadcast(listed.select("a", "b")), ["a", "b"], "left_anti"))
    known = build_cascade(listed.select("a", "b"), corpus)
    blocked = build_cascade(listed.where("verdict = 'block'").select("a", "b"),
                            listed.where("verdict <> 'block'").select("a", "b"))
    cascades = pages.sparkSession.sparkContext.broadcast((known, blocked))

    @F.arrow_udf("struct<at:int,block:boolean>")
    def longest_rule(hashes: pa.Array) -> pa.Array:
        known, blocked = cascades.value
        pairs = hashes.flatten()
        a, b = (pairs.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        lengths = hashes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(hashes)), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        found = np.flatnonzero(in_cascade(known, a, b)) if len(a) else np.empty(0, int)
        rows, first = np.unique(row[found], return_index=True)
        at, block = np.full(len(hashes), -1, np.int32), np.zeros(len(hashes), bool)
        at[rows] = place[found[first]]
        block[rows] = in_cascade(blocked, a[found[first]], b[found[first]]) if len(rows) else False
        return pa.StructArray.from_arrays([pa.array(at), pa.array(block)], ["at", "block"])

    found = parts.withColumn("judged", F.struct(
        "judged.*", keys.alias("keys"), longest_rule(F.transform(keys, key_hashes)).alias("rule")))
    rule = F.get("judged.keys", F.when(F.col("judged.rule.at") >= 0, F.col("judged.rule.at")))
    verdict = (F.when(F.col("judged.rule.at") < 0, F.lit(otherwise))
               .when(F.col("judged.rule.block"), F.lit("block")).otherwise(F.lit("allow")))
    return found.withColumn("judged", F.struct("judged.host", "judged.path", rule.alias("rule"),
                                               verdict.alias("verdict")))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Job: host, path, deciding rule and verdict of every page's URL under the standing rules."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "judged.*")
