"""Near-duplicate documents: MinHash signatures in bands, confirmed on the full shingle sets.

Documents with the same shingles are one node from the start. Others become
candidates when all hashes of a band agree; chains of candidates form clusters, and
only inside a cluster are texts compared. Links that hold give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rubrica.llm.components import connected_components, link_forest, with_smallest
from rubrica.llm.hashing import BASE, StringHashes, mixed
from rubrica.llm.storage import written
from rubrica.llm.tiles import in_tiles

SHINGLE = 5
SIMILAR = 75  # per cent
BANDS, ROWS = 30, 5
SLACK = 0.15  # over four standard deviations of a signature's estimate
TILE_SHINGLES = 1 << 20
UNIVERSAL = np.random.default_rng(5).integers(1, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; of all words as one if there are fewer."""
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(~SPACE[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    words = mixed(StringHashes(data)(starts, ends))
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = runs * BASE + words[i:len(words) - size + 1 + i]
    return np.unique(mixed(runs + np.uint64(size)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set; sets go through in slices."""
    a, b = UNIVERSAL
    return np.min([(hashes[i:i + 4096, None] * a + b).min(axis=0) for i in range(0, len(hashes), 4096)], axis=0)


SKETCH = pa.struct([("n_shingles", pa.int64()), ("same", pa.int64()), ("bands", pa.list_(pa.int64()))])


@F.arrow_udf(T.StructType().add("n_shingles", "long").add("same", "long").add("bands", T.ArrayType(T.LongType())))
def _sketch(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts.cast(pa.binary()):
        found = shingles(text.as_buffer().to_pybytes()) if text.is_valid else ()
        if not len(found):
            out.append((0, None, []))
            continue
        keys = np.arange(BANDS, dtype=np.uint64)
        for row in signature(found).reshape(BANDS, ROWS).T:
            keys = mixed(keys * BASE + row)
        out.append((len(found), mixed(found + np.uint64(len(found))).sum(dtype=np.uint64).astype(np.int64), keys.view(np.int64)))
    counts, same, bands = zip(*out) if out else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(same, pa.int64()),
                                       pa.array(bands, pa.list_(pa.int64()))], fields=list(SKETCH))


def are_similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets share at least SIMILAR per cent of their union."""
    if 100 * min(len(x), len(y)) < SIMILAR * max(len(x), len(y)):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= SIMILAR * (len(x) + len(y) - both)


def _linked(sets: list[np.ndarray], blocks: np.ndarray) -> list[int]:
    """Smallest member linked to each set of a cluster. Two blocks are compared with each other only."""
    def pairs(root) -> Iterator[tuple[int, int]]:
        if len(sets) <= 8:
            candidates = ((i, j) for i in range(len(sets)) for j in range(i))
        else:
            signatures = np.array([signature(s) for s in sets])
            candidates = _by_likeness(signatures)
        across = blocks.min() != blocks.max()
        for i, j in candidates:
            if not (across and blocks[i] == blocks[j]) and root(i) != root(j) and are_similar(sets[i], sets[j]):
                yield i, j

    return link_forest(pairs, len(sets))


def _by_likeness(signatures: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs whose signatures agree enough for the full sets to pass, likeliest first within a slice."""
    for i in range(1, len(signatures)):
        share = (signatures[:i] == signatures[i]).mean(axis=1)
        near = np.flatnonzero(share >= SIMILAR / 100 - SLACK)
        for j in near[np.argsort(-share[near], kind="stable")]:
            yield i, int(j)


def _compare_tile(table: pa.Table) -> pa.Table:
    """Links within each cluster of a tile, as (a, b) with b the smallest id that a is linked to."""
    order = np.lexsort((table["id"].to_numpy(), table["cluster"].to_numpy()))
    ids, clusters, blocks = (table[c].to_numpy()[order] for c in ("id", "cluster", "block"))
    texts = table["text"].cast(pa.binary())
    bounds = np.flatnonzero(np.diff(clusters, prepend=clusters[0] - 1, append=clusters[-1] + 1))
    a, b = [], []
    for start, end in zip(bounds, bounds[1:]):
        if end - start > 1:
            sets = [shingles(texts[int(k)].as_py()) for k in order[start:end]]
            own = ids[start:end]
            a.append(own)
            b.append(own[_linked(sets, blocks[start:end])])
    a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (a, b))
    return pa.table({"a": a[a != b], "b": b[a != b]})


def find_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_shingles, component_id, kept.

    A component is named by its smallest key, whose document is kept. Null, empty and
    blank texts have no shingles and are alone, as are rows without a key; rows with
    the same key are one node.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = written(texts.select("id", _sketch("text").alias("s")).select("id", "s.*"), "minhash_sketches")
    # One document stands for all with the same shingles.
    nodes = written(with_smallest(sketches.where("same is not null and id is not null").select("id", "same"),
                                  "same", "id", "node").select("id", "node"), "minhash_nodes")
    banded = (sketches.join(nodes.where("id = node").select("id").distinct(), "id", "left_semi")
              .select("id", "n_shingles", F.explode("bands").alias("band")))
    candidates = with_smallest(banded.select("id", "band"), "band", "id", "first", at_least=2)
    clusters = written(connected_components(candidates.select(F.col("id").alias("a"), F.col("first").alias("b"))),
                       "minhash_clusters")

    # Clusters share tiles of a bounded number of shingles; every two texts of a cluster meet in one.
    sized = clusters.join(sketches.select("id", "n_shingles").distinct(), "id").withColumnRenamed("component_id", "cluster")
    placed = in_tiles(sized, "cluster", "n_shingles", TILE_SHINGLES).drop("n_shingles")
    links = texts.join(placed, "id").groupBy("tile").applyInArrow(_compare_tile, "a bigint, b bigint")
    components = written(connected_components(links), "minhash_components")
    named = nodes.join(components.withColumnRenamed("id", "node"), "node", "left").select(
        "id", F.coalesce("component_id", "node").alias("component_id")).distinct()
    return sketches.join(named, "id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each component, all columns kept: the one with the smallest key.

    Rows are told apart by numbers of their own, so a row that was delivered twice is kept
    once, whether it has a key or not. Null, empty and blank texts all stay.
    """
    numbered = written(documents.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("document")),
                       "numbered_documents")
    rows = numbered.select("number", F.col(f"document.{key}").alias("key"), F.col(f"document.{text}").alias("text"))
    members = find_near_duplicates(rows, "number").select("number", "component_id").join(rows.select("number", "key"), "number")
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("key"), "key", "number")).alias("first")).select("first.number")
    return numbered.join(kept, "number", "left_semi").select("document.*")


def documents_by_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Job: every document's group of near-duplicates and whether it stands for the group."""
    return find_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
