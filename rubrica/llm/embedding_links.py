"""Links between embeddings of nearly the same direction, found by permutations of pivots.

Every vector is described by its nearest pivots. Each pair of pivots has an inverted
list of the vectors that have both near them, so vectors that share two pivots or
more meet in a list; there their cosine is computed in full. Vectors at the threshold
of 0.9 share two of seven pivots in over 99.9 per cent of cases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubrica.llm.components import connected_components, with_smallest
from rubrica.llm.storage import written
from rubrica.llm.tiles import in_tiles

COSINE = 0.9
PIVOTS = 64  # at most 64: a vector's pivots are the bits of one number
NEAREST = 7
SAMPLE = 2048  # vectors that pivots are chosen from
TILE_VECTORS = 4096


def choose_pivots(vectors: DataFrame, number: int = PIVOTS) -> np.ndarray:
    """Directions of ``number`` vectors (id, vector) that lie far apart, from a fixed sample.

    Each pivot is the vector farthest from those before it. A cluster thus gets few pivots
    however many vectors it has; with many, the order of its members' pivots would be noise.
    """
    ids = [r["id"] for r in vectors.select("id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()]
    rows = sorted(vectors.where(F.col("id").isin(ids)).select("id", "vector").collect(), key=lambda r: r["id"])
    found = np.array([r["vector"] for r in rows], dtype=np.float64)
    if not len(found):
        return found
    found /= np.linalg.norm(found, axis=1, keepdims=True)
    chosen, nearest = [0], found @ found[0]
    while len(chosen) < min(number, len(found)):
        nearest[chosen[-1]] = np.inf
        farthest = int(nearest.argmin())
        if len(chosen) > 1 and nearest[farthest] > COSINE:  # each vector has a pivot close by
            break
        chosen.append(farthest)
        nearest = np.maximum(nearest, found @ found[chosen[-1]])
    return found[chosen]


def _describe(pivots: np.ndarray):
    """A column function: the bits of a vector's nearest pivots."""
    @F.arrow_udf("bigint")
    def near(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
        order = np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :NEAREST]
        return pa.array(np.bitwise_or.reduce(np.uint64(1) << order.astype(np.uint64), axis=1).view(np.int64))

    return near


def _lists(near: str, size: str):
    """The inverted lists a vector is in: its length and every two of its pivots, as one number."""
    pivots = F.filter(F.sequence(F.lit(0), F.lit(PIVOTS - 1)), lambda i: F.getbit(near, i) == 1)
    return F.flatten(F.transform(pivots, lambda p: F.transform(F.filter(pivots, lambda q: q > p),
                                                               lambda q: (F.col(size).cast("long") * PIVOTS + p) * PIVOTS + q)))


def _link_list(ids, weights, near, x, blocks, first: int, second: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within one list: how many each vector has, and the smallest vector it is connected to.

    Two vectors may share several lists; they are linked in the one of their two lowest shared pivots.
    """
    below = np.uint64((1 << second) - 1)
    linked = np.zeros(len(ids), dtype=np.int64)
    rows, columns = [], []
    for start in range(0, len(ids), 512):
        i, j = np.nonzero(x[start:start + 512] @ x.T >= COSINE)
        i += start
        own = (near[i] & near[j] & below) == np.uint64(1 << first)
        own &= (i != j) & ((blocks[i] != blocks[j]) | (blocks.min() == blocks.max()))
        rows.append(i[own])
        columns.append(j[own])
    i, j = np.concatenate(rows), np.concatenate(columns)
    np.add.at(linked, i, weights[j])
    label = np.arange(len(ids))
    while True:  # the smallest label spreads along the links
        new = label.copy()
        np.minimum.at(new, i, label[j])
        new = new[new]
        if (new == label).all():
            return linked, ids[label]
        label = new


def _link_tile(table: pa.Table) -> pa.Table:
    order = np.lexsort((table["id"].to_numpy(), table["list"].to_numpy()))
    ids, weights, near, lists, blocks = (table[c].to_numpy()[order] for c in ("id", "copies", "near", "list", "block"))
    x = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)[order]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    bounds = np.flatnonzero(np.diff(lists, prepend=-1, append=-1))
    parts = [_link_list(ids[s:e], weights[s:e], near[s:e].view(np.uint64), x[s:e], blocks[s:e], *divmod(int(lists[s]) % PIVOTS ** 2, PIVOTS))
             for s, e in zip(bounds, bounds[1:])]
    linked, smallest = (np.concatenate(p) for p in zip(*parts))
    kept = linked > 0
    return pa.table({"id": ids[kept], "linked": linked[kept], "smallest": smallest[kept]})


def link_embeddings(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: key, n_links, component_id, kept.

    Vectors that are null, zero or hold null or non-finite components link with nothing, as
    do rows without a key; others link with vectors of their own length only. Equal vectors
    are linked and handled as one.
    """
    values = F.col("vector")
    valid = (F.size(values) > 0) & F.forall(values, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = rows.where(valid & F.exists(values, lambda v: v != 0) & F.col("id").isNotNull())
    usable = usable.withColumns({"h": F.xxhash64("vector"), "k": F.xxhash64(F.lit(1), "vector")})
    nodes = written(with_smallest(usable.select("id", "h", "k"), ["h", "k"], "id", "node").select("id", "node"), "vector_nodes")
    copies = nodes.groupBy(F.col("node").alias("id")).agg(F.count("*").alias("copies"))
    # Zeros after the shorter vectors change no cosine among vectors of one length.
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector")))
    distinct = usable.join(copies, "id").select("id", "copies", F.size("vector").alias("size"), filled.alias("vector"))
    near = _describe(choose_pivots(distinct.select("id", "vector")))
    distinct = written(distinct.withColumn("near", near("vector")), "vector_pivots")

    listed = distinct.select("id", "copies", "near", "vector", F.explode(_lists("near", "size")).alias("list"))
    placed = in_tiles(listed.withColumn("one", F.lit(1)), "list", "one", TILE_VECTORS).drop("one")
    links = written(placed.groupBy("tile").applyInArrow(_link_tile, "id bigint, linked bigint, smallest bigint"), "vector_links")
    counts = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("smallest").alias("b")))
    per_node = written(copies.join(counts, "id", "left").join(components, "id", "left").select(
        F.col("id").alias("node"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")), "vector_components")
    found = nodes.join(per_node, "node").select("id", "n_links", "component_id")
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def embeddings_by_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Job: links and component of every embedding."""
    return link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
