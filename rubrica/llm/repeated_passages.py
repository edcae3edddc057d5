"""Long byte strings that occur more than once in a corpus, removed wherever they stand.

Every string of LENGTH bytes has an anchor: the short string in it with the smallest
hash. Equal strings have equal anchors, so strings need comparing only within the
group of their anchor. An anchor occurrence stands for a run of strings and their
common context; contexts that are equal as a whole are settled by counting, and only
the different contexts of a repeated anchor are compared byte by byte.

Passages of short words may repeat at length and still be under LENGTH bytes. They stay
in the text, but are counted: every PASSAGE words have an anchor of PASSAGE_ANCHOR words,
chosen the same way, and anchors that stand in several documents are counted for each.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rubrica.llm.hashing import StringHashes, mixed
from rubrica.llm.storage import written
from rubrica.llm.tiles import in_tiles

LENGTH = 400
ANCHOR = 32
PASSAGE = 50
PASSAGE_ANCHOR = 32
TILE_BYTES = 8 << 20
LOW = np.uint64(0xFFFFFFFF)


def _smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima within blocks of that width."""
    size = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, ~np.uint64(0))).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:size], forward[width - 1:width - 1 + size])


def anchors(hashes: StringHashes) -> tuple[np.ndarray, ...]:
    """Anchor hash, first start, last start and context hash of each run of strings with one anchor."""
    if len(hashes.sums) <= LENGTH:
        return (np.empty(0, np.int64),) * 4
    short = mixed(hashes.all_of_length(ANCHOR))
    ranked = (short & ~LOW) | np.arange(len(short), dtype=np.uint64)
    place = (_smallest_in_windows(ranked, LENGTH - ANCHOR + 1) & LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    context = mixed(hashes(first, last + LENGTH) + (last - first).astype(np.uint64))
    return short[place[first]].view(np.int64), first, last, context.view(np.int64)


def passage_anchors(data: np.ndarray, hashes: StringHashes) -> np.ndarray:
    """The distinct anchors of all stretches of PASSAGE words."""
    edges = np.flatnonzero(np.diff((data != 32) & ((data < 9) | (data > 13)), prepend=False, append=False))
    if len(edges) < 2 * PASSAGE:
        return np.empty(0, np.int64)
    words = StringHashes(mixed(hashes(edges[::2], edges[1::2])))
    return np.unique(_smallest_in_windows(mixed(words.all_of_length(PASSAGE_ANCHOR)), PASSAGE - PASSAGE_ANCHOR + 1)).view(np.int64)


RUN = ["anchor", "first", "last", "context"]


@F.arrow_udf(T.StructType().add("runs", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in RUN])))
             .add("passages", T.ArrayType(T.LongType())))
def _anchors(texts: pa.Array) -> pa.Array:
    runs, passages = [], []
    for text in texts.cast(pa.binary()):
        data = np.frombuffer(text.as_buffer() if text.is_valid else b"", dtype=np.uint8)
        hashes = StringHashes(data)
        runs.append(anchors(hashes))
        passages.append(passage_anchors(data, hashes))

    def lists(parts: list[np.ndarray], values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), values)

    columns = [pa.array(np.concatenate([np.empty(0, np.int64), *(run[i] for run in runs)])) for i in range(len(RUN))]
    return pa.StructArray.from_arrays([lists([run[0] for run in runs], pa.StructArray.from_arrays(columns, RUN)),
                                       lists(passages, pa.array(np.concatenate([np.empty(0, np.int64), *passages])))], ["runs", "passages"])


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _cut_out(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The contexts of the given runs of strings."""
    return pa.array([[text[p["first"]:p["last"] + LENGTH] for p in row]
                     for text, row in zip(texts.cast(pa.binary()).to_pylist(), places.to_pylist())], pa.list_(pa.binary()))


def _compare_tile(table: pa.Table) -> pa.Table:
    """Which strings of each context also stand in another context of the same anchor: ranges of starts."""
    order = np.argsort(table["anchor"].to_numpy(), kind="stable")
    anchor, context = (table[c].to_numpy()[order] for c in ("anchor", "context"))
    texts = table["body"]
    bounds = np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1, append=anchor[-1] + 1))
    out = []
    for start, end in zip(bounds, bounds[1:]):
        if end - start < 2:
            continue
        hashes = [StringHashes(np.frombuffer(texts[int(k)].as_py(), np.uint8)).all_of_length(LENGTH) for k in order[start:end]]
        _, group, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        repeated, offset = count[group] > 1, 0
        for i, own in enumerate(hashes):
            edges = np.flatnonzero(np.diff(repeated[offset:offset + len(own)], prepend=False, append=False))
            out += [(anchor[start + i], context[start + i], int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2])]
            offset += len(own)
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else ((),) * 4)], names=["anchor", "context", "from", "to"])


SPANS = pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                   ("kept", pa.binary())])


@F.arrow_udf(T.StructType().add("n_bytes", "long").add(
    "spans", T.ArrayType(T.StructType().add("start", "long").add("end", "long"))).add("kept", "binary"))
def _removed(texts: pa.Array, starts: pa.Array) -> pa.Array:
    """Removed spans and the remaining bytes, from the ranges of starts of repeated strings."""
    out = []
    for text, ranges in zip(texts.cast(pa.binary()).to_pylist(), starts.to_pylist()):
        text, spans = text or b"", []
        for r in sorted(ranges or [], key=lambda r: r["from"]):
            if spans and r["from"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], r["to"] + LENGTH)
            else:
                spans.append({"start": r["from"], "end": r["to"] + LENGTH})
        cuts = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
        out.append({"n_bytes": len(text), "spans": spans, "kept": b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))})
    return pa.array(out, SPANS)


def remove_repeated(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_bytes, ``spans`` of removed bytes (end exclusive), the ``kept`` bytes and n_shared.

    A byte goes if it is part of a string of LENGTH bytes that starts anywhere else too,
    in the same document or another; strings never run across documents. The remaining
    bytes may end within a character. Null and short texts lose nothing; repeated rows
    are copies of each other.

    ``n_shared`` counts anchors of word passages that other documents hold too. It is above 0 for
    every document that shares PASSAGE consecutive words with another one, and 0 for one that
    shares no PASSAGE_ANCHOR words. A row delivered twice counts its anchors twice.
    """
    texts = documents.select(F.col(key).alias("id"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    found = written(texts.select("id", "hash", _anchors("text").alias("found")).select("id", "hash", "found.*"), "anchor_runs")
    runs = found.select("id", "hash", F.inline("runs"))
    passages = found.select("id", "hash", F.explode("passages").alias("passage"))
    contexts = runs.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("id", "hash", "first", "last")).alias("one"))
    contexts = written(contexts.join(contexts.groupBy("anchor").agg(F.sum("n").alias("all"), F.count("*").alias("contexts"))
                                     .where("all > 1"), "anchor"), "anchor_contexts")

    # One occurrence of each context of an anchor that has several is cut out of its text and compared.
    wanted = (contexts.where("contexts > 1").select("anchor", "context", "one.*")
              .groupBy("id", "hash").agg(F.collect_list(F.struct("anchor", "context", "first", "last")).alias("places")))
    bodies = (texts.alias("t").join(wanted.alias("w"), F.expr("t.hash = w.hash and t.id <=> w.id")).select(
        F.explode(F.arrays_zip("places", _cut_out("text", "places").alias("body"))).alias("x"))
        .select("x.places.anchor", "x.places.context", "x.body").dropDuplicates(["anchor", "context"]))
    sized = bodies.select("anchor", "context", "body", F.col("context").alias("id"), F.length("body").alias("size"))
    compared = in_tiles(written(sized, "anchor_bodies"), "anchor", "size", TILE_BYTES).groupBy("tile").applyInArrow(
        _compare_tile, "anchor bigint, context bigint, from bigint, to bigint")
    whole = contexts.where("n > 1").select("anchor", "context", F.lit(0).cast("long").alias("from"), (F.col("one.last") - F.col("one.first")).alias("to"))
    repeated = written(whole.union(compared).distinct(), "repeated_contexts")

    common = passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
    starts = runs.join(repeated, ["anchor", "context"]).select("id", "hash", F.struct(
        (F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to")).alias("to")).alias("range"), F.lit(0).alias("shared"))
    shared = passages.join(common, "passage").select("id", "hash", F.lit(None).cast("struct<from:bigint,to:bigint>"), F.lit(1))
    repeats = starts.union(shared).groupBy("id", "hash").agg(F.collect_set("range").alias("starts"), F.sum("shared").alias("n_shared"))
    joined = texts.alias("t").join(written(repeats, "repeated_starts").alias("s"), F.expr("t.hash = s.hash and t.id <=> s.id"), "left")
    return joined.select(F.col("t.id").alias(key), _removed("text", "starts").alias("r"), F.coalesce("n_shared", F.lit(0)).alias("n_shared")).select(
        key, "r.*", "n_shared")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Job: per document, the bytes removed as repeated passages, a digest of what is left, and passages shared with others."""
    return remove_repeated(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "n_shared")
