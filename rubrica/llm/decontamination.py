"""Benchmark passages in training documents, found with an FM-index per shard.

A shard is the batch of documents that a task holds. Its words are indexed as a
Burrows-Wheeler transform in a wavelet matrix; all benchmark windows are searched
backwards at once, their places come from sampled suffix positions, and the words
they cover are merged into removal spans. Words that no benchmark uses cannot be
part of a window, so they only part the runs that are indexed.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rubrica.llm.words import PLAIN, plain_words

WINDOW = 10
BLOCK_BYTES = 32 << 20
SAMPLE_EVERY = 8
SPANS = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer"))
FOUND = T.StructType().add("n_words", "long").add("spans", SPANS).add("items", T.ArrayType(T.StringType()))


class Windows:
    """The distinct windows of some benchmark items as rows of word numbers (0 before short ones)."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)]
            for i in range(max(1, len(words) - size + 1) if words else 0):
                owned = owners.setdefault(tuple(words[i:i + size]), set())
                if item is not None:
                    owned.add(item)
        self.rows = np.zeros((len(owners), size), dtype=np.int64)
        for row, window in zip(self.rows, owners):
            row[size - len(window):] = window
        self.lengths = (self.rows > 0).sum(axis=1)
        self.items = sorted(set().union(*owners.values()))
        place = {item: i for i, item in enumerate(self.items)}
        self.owners = [np.array([place[i] for i in sorted(owned)], dtype=np.int64) for owned in owners.values()]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the compared length. Every 0 is an end of its own, in text order."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum())
    step, n = 1, len(symbols)
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[:max(0, n - step)] = rank[step:] + 1
        keys = rank.astype(np.int64) * (rank.max() + 2) + following
        order = np.argsort(keys, kind="stable")
        new = np.empty(n, dtype=np.int64)
        new[order] = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
        if n == 0 or new.max() == n - 1:
            return order
        rank, step = new, step * 2


class FMIndex:
    """Backward search over a text of word numbers, in which 0 ends a run."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_array(symbols)
        last = symbols[order - 1]
        self.size = len(symbols)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=largest + 1))))
        self.zeros = []  # per bit, from the highest: running count of zeros
        left = last
        self.shifts = range(max(1, int(largest).bit_length()) - 1, -1, -1)
        for shift in self.shifts:
            bit = (left >> shift) & 1
            self.zeros.append(np.concatenate(([0], np.cumsum(1 - bit))).astype(np.int32))
            left = np.concatenate((left[bit == 0], left[bit == 1]))
        self.firsts = np.zeros(largest + 1, dtype=np.int64)
        symbols_here, first = np.unique(left, return_index=True)
        self.firsts[symbols_here] = first
        self.last = last
        begins = (order % SAMPLE_EVERY == 0) | (last == 0)
        self.sampled = np.where(begins, order, -1)

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before a place."""
        at = before
        for shift, zeros in zip(self.shifts, self.zeros):
            below = zeros[at]
            at = np.where((symbol >> shift) & 1, zeros[-1] + at - below, below)
        return at - self.firsts[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each pattern."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), self.size, dtype=np.int64)
        for column in patterns.T[::-1]:
            live = np.flatnonzero((column > 0) & (low < high))
            symbol = column[live]
            low[live] = self.smaller[symbol] + self.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to a sampled one and count the steps."""
        places, steps = self.sampled[rows], 0
        left = np.flatnonzero(places < 0)
        rows = rows[left]
        while len(left):
            steps += 1
            symbol = self.last[rows]
            rows = self.smaller[symbol] + self.rank(symbol, rows)
            found = self.sampled[rows]
            places[left[found >= 0]] = found[found >= 0] + steps
            left, rows = left[found < 0], rows[found < 0]
        return places


def search_shard(texts: list[bytes], windows: Windows) -> list[dict]:
    """Words, removal spans (word numbers, end exclusive) and items of each text of a shard."""
    out = [{"n_words": 0, "spans": [], "items": []} for _ in texts]
    shortest = int(windows.lengths.min(initial=WINDOW))
    number, symbols, places, owners = windows.numbers.get, [], [], []
    for i, text in enumerate(texts):
        words = plain_words(text)
        out[i]["n_words"] = len(words)
        known = np.fromiter(map(number, words, repeat(0)), dtype=np.int64, count=len(words))
        edges = np.flatnonzero(np.diff(known > 0, prepend=False, append=False))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= shortest:
                symbols += [known[start:end], np.zeros(1, dtype=np.int64)]
                places.append(np.arange(start, end + 1))
                owners.append(np.full(end - start + 1, i))
    if not symbols or not len(windows.rows):
        return out
    place, owner = np.concatenate(places), np.concatenate(owners)
    index = FMIndex(np.concatenate(symbols), len(windows.numbers))
    low, high = index.search(windows.rows)
    counts = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + low[window]
    found = index.locate(rows)

    covered = np.zeros(index.size + 1, dtype=np.int64)
    np.add.at(covered, found, 1)
    np.add.at(covered, found + windows.lengths[window], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False))
    for start, end in zip(edges[::2], edges[1::2]):
        out[owner[start]]["spans"].append({"start": int(place[start]), "end": int(place[start] + end - start)})
    for text, which in np.unique(np.stack([owner[found], window], axis=1), axis=0):
        out[text]["items"].append(windows.owners[which])
    for one in out:
        if one["items"]:
            one["items"] = [windows.items[i] for i in np.unique(np.concatenate(one["items"]))]
    return out


def _search(windows: Windows):
    """A column function that searches texts for one block of the benchmark."""
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        found = search_shard([t or b"" for t in texts.cast(pa.binary()).to_pylist()], windows)
        return pa.array(found, pa.struct([
            ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ("items", pa.list_(pa.string()))]))

    return search


@F.arrow_udf(SPANS)
def _merged(spans: pa.Array) -> pa.Array:
    out = []
    for row in spans.to_pylist():
        merged: list[dict] = []
        for span in sorted(row or [], key=lambda s: s["start"]):
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        out.append(merged)
    return pa.array(out, spans.type)


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        if text is not None:
            words = [m.span() for m in re.finditer(b"[^ ]+", text.translate(PLAIN))]
            for cut in reversed(cuts):
                text = text[:words[cut["start"]][0]] + text[words[cut["end"] - 1][1]:]
        out.append(text)
    return pa.array(out, pa.binary()).cast(pa.string())


def find_passages(benchmark: DataFrame, text: str = "text", size: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> Column:
    """A column for documents: struct of n_words, removal spans (word numbers) and items.

    A window is ``size`` consecutive words of an item of ``benchmark`` (item_id, text); a
    shorter item is one window. Null and empty texts have no words and hold nothing;
    items without an id still mark words. The benchmark is sent to the tasks in blocks
    of at most ``block_bytes`` (or one item) of text, each searched for in turn.
    """
    rows = benchmark.select(F.col("item_id").cast("string"), F.encode("text", "UTF-8"), F.octet_length("text"))
    blocks, filled = [[]], 0
    for item, body, length in rows.where("text is not null").toLocalIterator():
        if filled and filled + length > block_bytes:
            blocks, filled = [*blocks, []], 0
        blocks[-1].append((item, bytes(body)))
        filled += length
    found = [_search(Windows(block, size))(text) for block in blocks]
    if len(found) == 1:
        return found[0]
    parts = F.array(*found)
    return F.struct(found[0]["n_words"].alias("n_words"), _merged(F.flatten(parts["spans"])).alias("spans"),
                    F.array_distinct(F.flatten(parts["items"])).alias("items"))


def remove_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without the benchmark passages in ``text``; a document that was nothing else goes.

    Documents without such passages stay as they are, empty ones included.
    """
    # Results pass through explode() so that filters above are not moved below them: each text is searched once.
    row = documents.select(F.struct("*").alias("row"), F.col(text).alias("body"))
    row = row.select("*", F.explode(F.array(find_passages(benchmark, "body"))).alias("found"))
    hit = F.size("found.spans") > 0
    rest = _without(F.when(hit, F.col("body")), F.col("found.spans"))
    row = row.select("*", F.explode(F.array(rest)).alias("rest")).where(~hit | F.rlike("rest", F.lit("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]")))
    return row.select(*[F.when(hit, F.col("rest")).otherwise(F.col("body")).alias(c) if c == text else
                        F.col(f"row.`{c}`").alias(c) for c in documents.columns])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Job: per document, how many of its words stand in benchmark passages, and of which items."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = documents.select("doc_id", find_passages(benchmark).alias("found"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
