"""Words that repeat periodically, such as a phrase said over and over, found with suffix trees.

A run is a stretch of words with a smallest period that no neighbouring word extends. The
Lyndon root of every run is the longest Lyndon word at its place, for the order of words
or for its reverse, so twice as many candidates as words suffice. Each is extended to
both sides by longest common extensions: these are depths of lowest common ancestors in
Ukkonen's suffix trees of the text and of its reversal, looked up in the Euler tours.

Trees are built only for stretches that can hold a run: a run of at least EXPONENT periods
has every three words of it again within one period, so it shows in the distances between equal triples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHORTEST = 6  # words
EXPONENT = 4  # times that a run holds its period, at least
TRIPLE = 3
END = -1  # closes a text in its tree; sorts before all words


def suffix_tree(words: list[int]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Ukkonen's suffix tree of ``words``, which end with END: children by first word, start and length of each edge."""
    size = len(words)
    children: list[dict[int, int]] = [{}]
    starts, lengths, links = [0], [size + 1], [0]
    node, open_words = 0, 0
    for place, word in enumerate(words):
        open_words += 1
        inner = 0  # the inner node made last, whose suffix link is still to be set
        while open_words:
            first = place - open_words + 1
            child = children[node].get(words[first])
            while child is not None and open_words > lengths[child]:
                node = child
                open_words -= lengths[child]
                first += lengths[child]
                child = children[node].get(words[first])
            if child is None:
                children[node][words[first]] = len(starts)
                children.append({})
                starts.append(first)
                lengths.append(size - first)
                links.append(0)
                links[inner] = node
                inner = 0
            else:
                middle = starts[child] + open_words - 1
                if words[middle] == word:
                    links[inner] = node
                    break
                new = len(starts)
                children += [{word: new + 1, words[middle]: child}, {}]
                starts += [starts[child], place]
                lengths += [open_words - 1, size - place]
                links += [0, 0]
                children[node][words[first]] = new
                lengths[child] -= middle - starts[child]
                starts[child] = middle
                links[inner] = inner = new
            if node:
                node = links[node]
            else:
                open_words -= 1
    return children, starts, lengths


class Extensions:
    """Longest common extensions of any two places of a text in constant time."""

    def __init__(self, words: list[int]):
        words = [*words, END]
        children, _, lengths = suffix_tree(words)
        # The Euler tour meets the leaves in the order of their suffixes; between two of them it
        # turns at their lowest common ancestor, the highest node it touches there.
        order, turns = [], []
        tour, turn, fresh = [(0, 0)], 0, True
        while tour:
            node, above = tour.pop()
            if fresh:
                turn, fresh = above, False
            below = children[node]
            depth = above + lengths[node] if node else 0
            if below:
                tour += [(below[word], depth) for word in sorted(below, reverse=True)]
            else:
                order.append(len(words) - depth)
                turns.append(turn)
                fresh = True
        self.rank = np.empty(len(words), dtype=np.int64)
        self.rank[order] = np.arange(len(words))
        self.lowest = [np.array(turns, dtype=np.int32)]  # of each stretch of 1, 2, 4 ... turns
        while len(self.lowest[-1]) > 1 << (len(self.lowest) - 1):
            last, step = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words are equal from places ``i`` and ``j`` (different ones) on."""
        first, last = np.minimum(self.rank[i], self.rank[j]) + 1, np.maximum(self.rank[i], self.rank[j]) + 1
        level = np.frexp(last - first)[1] - 1
        out = np.empty(len(first), dtype=np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.lowest[k][first[own]], self.lowest[k][last[own] - (1 << k)])
        return out


def _next_smaller(rank: list[int]) -> list[int]:
    """For each place the next one of smaller rank; the number of places if there is none."""
    out, open_places = [len(rank)] * len(rank), []
    for place, value in enumerate(rank):
        while open_places and rank[open_places[-1]] > value:
            out[open_places.pop()] = place
        open_places.append(place)
    return out


def runs_of(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in ``words``, by start and period."""
    size = len(words)
    right, left = Extensions(words.tolist()), Extensions(words[::-1].tolist())
    rank = right.rank[:size]
    ends = np.concatenate([_next_smaller(r.tolist()) for r in (rank, -rank)])
    start = np.tile(np.arange(size), 2)
    start, ends = start[ends < size], ends[ends < size]
    after = right(start, ends)
    before = np.zeros(len(start), dtype=np.int64)
    inner = start > 0
    before[inner] = left(size - start[inner], size - ends[inner])
    period = ends - start
    found = np.stack((start - before, before + period + after, period), axis=1)
    found = found[found[:, 1] >= np.maximum(SHORTEST, EXPONENT * period)]
    return np.unique(found, axis=0)


def _stretches(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(chosen, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_runs(words: np.ndarray) -> np.ndarray:
    """As ``runs_of``, with trees only for the stretches that can hold a run."""
    none = np.empty((0, 3), dtype=np.int64)
    count = len(words) - TRIPLE + 1
    if len(words) < SHORTEST:
        return none
    pairs = words[:-1] * (int(words.max()) + 1) + words[1:]
    _, pairs = np.unique(pairs, return_inverse=True)
    triples = pairs[:-1] * (int(words.max()) + 1) + words[2:]
    order = np.argsort(triples, kind="stable")
    again = np.where(triples[order][1:] == triples[order][:-1], np.diff(order), len(words))
    near = np.full(count, len(words))
    near[order[1:]] = again
    near[order[:-1]] = np.minimum(near[order[:-1]], again)
    chosen, before = near < len(words), -1
    while before != (before := int(chosen.sum())) and before:
        first, end = _stretches(chosen)
        length = np.zeros(count, dtype=np.int64)
        length[chosen] = np.repeat(end - first, end - first)
        chosen &= near * EXPONENT <= length + TRIPLE - 1
    found = [runs_of(words[a:b + TRIPLE - 1]) + (a, 0, 0) for a, b in zip(*_stretches(chosen)) if b - a + TRIPLE > SHORTEST]
    return np.concatenate(found) if found else none


RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


@F.arrow_udf(T.StructType().add("runs", T.ArrayType(RUN)).add("collapsed", "string"))
def _runs(texts: pa.Array) -> pa.Array:
    columns, offsets, collapsed = [np.empty((0, 3), dtype=np.int64)], [0], []
    for text in texts.cast(pa.binary()).to_pylist():
        words = (text or b"").split()
        numbers: dict[bytes, int] = {}
        runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64))
        if len(runs):
            dropped = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            words = [w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]
        columns.append(runs)
        offsets.append(offsets[-1] + len(runs))
        collapsed.append(b" ".join(words))
    found = np.concatenate(columns)
    runs = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(found.T)], ["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def collapse_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``runs`` of words and the text ``collapsed`` to one period of each.

    Words are separated by ASCII white space. A run (start, length, period, in words) has
    SHORTEST words and EXPONENT periods at least; runs may overlap and come in order of
    start and period. ``collapsed`` holds the words that no run repeats, joined by single
    blanks. Null and empty texts have no runs and collapse to ''. Repeated rows and rows
    without a key are handled like any other.
    """
    return documents.select(F.col(key), _runs(text).alias("r")).select(key, "r.*")


def described(collapsed: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and checksums of all runs and of the collapsed text, per row of ``collapse_runs``."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("longest", longest).select(
        *[c for c in collapsed.columns if c not in ("runs", "collapsed")], F.size("runs").cast("long").alias("n_runs"),
        "longest.start", (-F.col("longest.less")).alias("length"), "longest.period",
        F.expr("1000 * -longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
