"""Hard negatives, packing and periodic runs against brute force, on small rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rubrica.llm import packing, periodic_runs

VECTORS = "vec_id bigint, embedding array<float>, label int, source string"


def expected_negatives(rows):
    scaled = {k: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for k, v, label, _ in rows
              if None not in (k, v, label) and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for anchor, (label, q) in scaled.items():
        if anchor % 10:
            continue
        scores = sorted((-min(max(sum(a * b for a, b in zip(q, v)), -2**63), 2**63 - 1), k) for k, (_, v) in scaled.items() if k != anchor)
        for positive, p in [(k, -s) for s, k in scores if scaled[k][0] == label][:5]:
            fitting = [(k, -s) for s, k in scores if scaled[k][0] != label and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(anchor, p_, r, k, p, s) for r, (k, s) in enumerate(fitting, 1) for p_ in [positive]]
    return out


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


ODD_TEXTS = [None, "", " \n ", "It's Don'T 'tis İ. ΣΑΣ. é. ́x, a b \x1c   日本語。 12.5, __x__ !",
             "a<|endoftext|>b <|startoftext|>", "word " * 9000, "ͅ. ŉ. ẞ, ½ ²x"]


def test_word_ids_equal_the_tokenizer(tokenizer):
    words, whole = packing.Words(tokenizer), Tokenizer.from_str(tokenizer)
    random.seed(2)
    letters = "aAéİΣß'’.,!?#<|>½²1́̇ 日ﬁ-_\"st "
    for text in ODD_TEXTS + ["".join(random.choices(letters, k=30)) for _ in range(500)]:
        assert np.frombuffer(words.ids(text), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def sequences(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["sequence_id"], []).append(r)
    return [sorted(s, key=lambda r: r["offset"]) for s in out.values()]


def test_packing_keeps_every_id_once_and_needs_no_padding(table, tokenizer):
    random.seed(4)
    texts = ODD_TEXTS + [" ".join(random.choices(["one", "two", "tree", "x"], k=random.randrange(900))) for _ in range(60)]
    df = packing.pack(table([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, ids string"), tokenizer)
    whole, pieces = Tokenizer.from_str(tokenizer), {}
    for sequence in sequences(df):
        size = sum(r["length"] for r in sequence)
        assert size <= 4096 and size & (size - 1) == 0 and len(sequence) <= 512
        assert [r["offset"] for r in sequence] == [sum(q["length"] for q in sequence[:i]) for i in range(len(sequence))]
        for r in sequence:
            pieces.setdefault(r["doc_id"], []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["example_tokens"]))
    for k, text in enumerate(texts):
        ids, want = [], whole.encode(text or "", add_special_tokens=False).ids + [packing.END]
        for start, piece, size in sorted(pieces[k]):
            assert start == len(ids) and size == len(want)
            ids += piece
        assert ids == want


def test_instruction_data_stays_whole_within_all_limits(table, tokenizer):
    random.seed(6)
    rows = [(str(k), "ask " * random.randrange(60), "say " * random.randrange(40)) for k in range(300)]  # made-up chat turns
    limits = packing.Limits(tokens=128, segments=3, loss_tokens=50)
    df = packing.pack(table(rows, "id string, ask string, say string"), tokenizer, "id", "ask", "say", limits, cut=False)
    loss = {k: len(say.split()) + 1 for k, _, say in rows}
    found = sequences(df)
    for sequence in found:
        assert len(sequence) <= 3 and sum(r["length"] for r in sequence) <= 128 and sum(loss[r["id"]] for r in sequence) <= 50
        assert all(r["length"] == r["example_tokens"] for r in sequence)
    assert sorted(r["id"] for s in found for r in s) == sorted(loss)


def test_packing_an_empty_table(table, tokenizer):
    assert packing.pack(table([], "doc_id bigint, text string"), tokenizer).collect() == []


def expected_runs(w):
    size, found = len(w), []
    for q in range(1, size // 4 + 1):
        i = 0
        while i + q < size:
            j = i
            while j + q < size and w[j] == w[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(6, 4 * q) and not any(w[i:j + q - d] == w[i + d:j + q] for d in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    random.seed(8)
    for _ in range(3000):
        size, period = random.randrange(50), random.randrange(1, 9)
        w = [random.randrange(random.choice([1, 2, 3, 5])) for _ in range(size)]
        start = random.randrange(size + 1)
        w = [w[i] if i < start else w[min(start + (i - start) % period, size - 1)] for i in range(size)]
        want = expected_runs(w)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(w, dtype=np.int64)).tolist()] == want
        if w:
            assert [tuple(r) for r in periodic_runs.runs_of(np.array(w, dtype=np.int64)).tolist()] == want


def test_collapsed_texts(table, rows):
    data = [(1, "so a b a b a b a b c", "x"), (2, None, "x"), (None, "", "x"), (4, "no\tno\nno no no  no", "x"),
            (4, "no\tno\nno no no  no", "x"), (5, "a b " * 5, "x"), (6, "long " * 50_000 + "end", "x")]
    df = periodic_runs.collapse_runs(table(data, "doc_id bigint, text string, runs string"))
    found = [(k, [tuple(r) for r in runs], text) for k, runs, text in rows(df)]
    assert sorted(found, key=repr) == sorted([
        (1, [(1, 8, 2)], "so a b c"), (2, [], ""), (None, [], ""), (4, [(0, 6, 1)], "no"), (4, [(0, 6, 1)], "no"),
        (5, [], " ".join(["a b"] * 5)), (6, [(0, 50_000, 1)], "long end")], key=repr)
    assert periodic_runs.collapse_runs(table([], "doc_id bigint, text string")).collect() == []
    described = periodic_runs.described(df.where("doc_id = 1")).first()
    assert tuple(described)[:6] == (1, 1, 1, 8, 2, 4000)
