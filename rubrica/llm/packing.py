"""Training sequences packed from examples by vector bin packing.

An example has three sizes: its tokens, one segment, and the tokens that bear loss. A
sequence has a limit on each. The next example of a sequence is the one whose sizes, as
shares of the limits, have the largest dot product with the room that is left, so it
fills most where most room is. Each task packs the examples it reads; nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END = 2  # id that closes every example
LAST = END.to_bytes(4, "little")
WAITING = 512  # examples that a sequence is chosen from
WAITING_SEQUENCES = 32  # or fewer, if they fill so many sequences
CACHED_WORDS = 1_000_000
MARKS = ".,;:!?*#$%&()-+/=\"<>[]{}|~@_^"
TASK_BIT = 33  # a sequence's number holds its task above this bit and its place there below


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


class Letters(dict):
    """How a tokenizer writes each character of its pieces, for ``str.translate``."""

    def __init__(self, split):
        self.split = split

    def __missing__(self, code: int) -> str:
        written = self[code] = "".join(piece for piece, _ in self.split(chr(code)))
        return written


class Words(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers.

    For tokenizers that never join characters across white space, so that a text's ids
    are those of its words, and that part letters from the marks after them. Ids are
    remembered per word and per piece of a word.
    """

    def __init__(self, tokenizer: str):
        self.whole = Tokenizer.from_str(tokenizer)
        self.normalize = self.whole.normalizer.normalize_str
        self.split = self.whole.pre_tokenizer.pre_tokenize_str
        self.tokenize = self.whole.model.tokenize
        self.letters = Letters(self.split)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(MARKS)
        if any(s in text for s in self.special):
            ids = _as_bytes(self.whole.encode(text, add_special_tokens=False).ids)
        elif letters != text and letters.lower().isalpha():
            ids = self[letters.encode()] + self[word[len(letters.encode()):]]
        else:
            normal = self.normalize(text)
            pieces = [normal.translate(self.letters)] if normal.isalpha() else [piece for piece, _ in self.split(normal)]
            ids = _as_bytes([t.id for piece in pieces for t in self.tokenize(piece)])
        self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """Ids of a text; a null text is empty."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


class Packer:
    """Examples that wait for a sequence, and the sequences made of them."""

    def __init__(self, limits: Limits, cut: bool):
        self.limits, self.cut = limits, cut
        # Stretches that wait: the number of their example, first token, end, and the example's first token with loss.
        self.waiting = np.empty((0, 4), dtype=np.int64)
        self.examples: dict[int, tuple] = {}
        self.added = 0

    def add(self, examples: list[tuple]) -> None:
        """Let examples wait: (key, ids, number of tokens at the end that bear loss)."""
        new = dict(enumerate(examples, self.added))
        self.added += len(new)
        alive = np.unique(self.waiting[:, 0]).tolist()
        self.examples = {number: self.examples[number] for number in alive} | new
        rows = [(number, 0, len(ids) // 4, len(ids) // 4 - loss) for number, (_, ids, loss) in new.items()]
        self.waiting = np.vstack((self.waiting, np.array(rows, dtype=np.int64).reshape(-1, 4)))

    def enough(self) -> bool:
        """Whether there is a choice of examples for the next sequence."""
        tokens = int((self.waiting[:, 2] - self.waiting[:, 1]).sum())
        return len(self.waiting) > WAITING or tokens > WAITING_SEQUENCES * self.limits.tokens

    def _fitting(self, tokens: int, loss_tokens: int) -> np.ndarray:
        """How many tokens of each stretch fit into the given room, from its first on."""
        _, start, end, loss = self.waiting.T
        return np.minimum(np.minimum(end - start, tokens), np.maximum(loss - start, 0) + loss_tokens)

    def sequence(self) -> list[tuple]:
        """The pieces of the next sequence in order: key, start, length, ids, tokens of the example."""
        most = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], dtype=np.int64)
        room, taken = most.copy(), []
        wanted = self._fitting(int(most[0]), int(most[2]))
        free = np.ones(len(wanted), dtype=bool)
        while room[0] and room[1] and free.any():
            fitting = np.where(free, self._fitting(int(room[0]), int(room[2])), 0)
            _, start, _, loss = self.waiting.T
            bearing = np.maximum(start + fitting - np.maximum(loss, start), 0)
            share = room / most ** 2
            fill = np.where((fitting == wanted) & free, fitting * share[0] + share[1] + bearing * share[2], -1)
            chosen = int(fill.argmax())
            if fill[chosen] < 0:  # nothing fits whole
                chosen = int(fitting.argmax())
                if not self.cut or not fitting[chosen]:
                    break
            taken.append((chosen, int(fitting[chosen])))
            free[chosen] = False
            room -= (fitting[chosen], 1, bearing[chosen])
        return self._cut_out(taken, int(most[0] - room[0]))

    def _cut_out(self, taken: list[tuple[int, int]], tokens: int) -> list[tuple]:
        """The pieces of a sequence, shortened to a power of two if it isn't full; that needs no padding."""
        if self.cut and tokens < self.limits.tokens:
            tokens = 1 << (tokens.bit_length() - 1)
        pieces = []
        for row, length in taken:
            length = min(length, tokens)
            tokens -= length
            number, start = self.waiting[row, :2].tolist()
            key, ids, _ = self.examples[number]
            if length:
                pieces.append((key, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4))
            self.waiting[row, 1] += length
        self.waiting = self.waiting[self.waiting[:, 1] < self.waiting[:, 2]]
        return pieces


def pack(examples: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", answer: str | None = None,
         limits: Limits = Limits(), cut: bool = True) -> DataFrame:
    """One row per piece: key, start, length, ids, example_tokens, sequence_id, offset.

    ``tokenizer`` is the content of a tokenizer file. An example is the ids of its text,
    then of its ``answer`` column if one is named, then END. With an answer, only that and
    END bear loss, else all tokens do. ``ids`` holds little-endian unsigned 32-bit numbers.

    With ``cut``, examples are cut where a sequence ends, and the last sequences of a task
    are powers of two long, so none needs padding. Without it only examples that exceed
    a limit by themselves are cut. Null texts are empty, and an empty example is END alone.
    Repeated rows and rows without a key are packed like any other. Sequence numbers
    follow from the partitions of ``examples``: write a shuffled table before packing it.
    """
    columns = [F.col(key), F.col(text).alias("text"), *([F.col(answer).alias("answer")] if answer else [])]
    rows = examples.select(*columns)
    kind = rows.schema[0].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = Words(tokenizer), Packer(limits, cut)
        number = TaskContext.get().partitionId() << TASK_BIT
        schema = None

        def sequences(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number
            out = []
            while packer.enough() or (last and len(packer.waiting)):
                offset = 0
                for piece in packer.sequence():
                    out.append((*piece, number, offset))
                    offset += piece[2]
                number += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

        for batch in batches:
            schema = pa.schema([(key, batch.schema.types[0]), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                                ("example_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for first in range(0, batch.num_rows, WAITING):
                new = []
                for name, *texts in zip(*(c.to_pylist() for c in batch.slice(first, WAITING).columns)):
                    ids = [words.ids(t) for t in texts] + [LAST]
                    borne = ids[1:] if answer else ids
                    new.append((name, b"".join(ids), sum(map(len, borne)) // 4))
                packer.add(new)
                yield from sequences(last=False)
        yield from sequences(last=True)

    return rows.mapInArrow(packed, f"`{key}` {kind}, start bigint, length bigint, ids binary, example_tokens bigint, "
                                   "sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Job: where every piece of every document stands in the packed sequences, with a checksum of its ids.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"),
        "sequence_id", "offset")
