"""Operators on documents against plain versions, with odd rows: null, empty, repeated, very long, clashing columns.

All texts, passwords and keys are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rubrica.llm import decontamination, licenses, mixture, near_duplicates, quality, repeated_passages, secret_scan
from rubrica.llm.words import count_spaced_words, plain_words

RANDOM = random.Random(3)
VOCABULARY = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 6))) for _ in range(300)]
DOCUMENTS = "doc_id long, text string, source string, size int, n_words int, row string, key string"


def words(n):
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


def corpus(table, texts):
    """Documents with columns named like those that the operators use inside."""
    return table([(i, t, "s", -1, -2, "r", "k") for i, t in enumerate(texts)], DOCUMENTS)


# ---- benchmark passages ----

def test_passages_match_a_plain_search(table):
    items = [words(30), words(12), "Un mot très court", None, "", words(12)]
    texts = [None, "", "...", words(400), f"{words(50)}. {items[0].upper()}! {words(9)}", items[1], items[1],
             f"{' '.join(items[0].split()[3:13])} {' '.join(items[0].split()[8:19])}", "x un MOT, très court", words(30_000) + " " + items[5]]
    benchmark = table(list(zip([10, 11, 12, 13, 14, None], items)), "item_id long, text string")
    docs = corpus(table, texts)
    windows = {}
    for item, text in zip([10, 11, 12, 13, 14, None], items):
        w = plain_words((text or "").encode())
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    for block_bytes in (1 << 20, 1):
        found = docs.select("doc_id", decontamination.find_passages(benchmark, block_bytes=block_bytes).alias("f")).collect()
        for row in found:
            w, hit, items_hit = plain_words((texts[row.doc_id] or "").encode()), set(), set()
            for window, owners in windows.items():
                for i in range(len(w) - len(window) + 1):
                    if w[i] == window[0] and tuple(w[i:i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        items_hit |= owners - {None}
            assert row.f.n_words == len(w)
            assert {i for s in row.f.spans for i in range(s.start, s.end)} == hit
            assert sorted(row.f["items"]) == sorted(map(str, items_hit))


def test_passages_are_cut_out(table):
    passage = words(15)
    docs = corpus(table, [f"Vor {passage}, nach.", passage, "sauber", None, ""])
    out = decontamination.remove_passages(docs, table([(1, passage)], "item_id long, text string"))
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {0: "Vor , nach.", 2: "sauber", 3: None, 4: ""}
    assert out.where("size = -1 and row = 'r'").count() == 4
    assert decontamination.remove_passages(docs.limit(0), table([], "item_id long, text string")).count() == 0


# ---- secrets ----

BASIC = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
         ("access", r"AKIA[A-Z0-9]+", 16, 0), ("hex", r"[0-9a-f]+", 32, 0)]
SECRETS = ["password: hunter2hunter2", "password=token: abcdefghij", "TOKEN = 'short' secret=\"long_enough.1\"", "AKIA" + "Q7" * 8,
           "é😀 api_key: 0123456789abcdef0123456789abcdef", "a" * 40 + "g" + "b" * 31, None, "", "nothing here",
           "token=" + "x" * 50_000, "secret: aaaaaaaa " * 300]


def test_secrets_match_regular_expressions(table):
    found = secret_scan.find_secrets(corpus(table, SECRETS)).collect()
    assert len(found) == len(SECRETS)
    for row in found:
        text = SECRETS[row.doc_id] or ""
        expected = sorted((m.start(), no, kind, m.end()) for no, (kind, pattern, shortest, group) in enumerate(BASIC)
                          for m in re.finditer(pattern, text) if len(m[group]) >= shortest)
        assert [tuple(s) for s in row.spans if s.kind in secret_scan.BASE_KINDS] == expected


def test_every_match_satisfies_its_trigram_query():
    matches = {"assign": ["Api_Key=12345678", "passwd:abcdefgh"], "access": ["AKIA" + "A" * 16]}
    for rule in secret_scan.RULES[:2]:
        for text in matches[rule.kind]:
            assert any(all(t in text.lower() for t in clause) for clause in secret_scan.trigram_query(rule.pattern))
    assert secret_scan.trigram_query("[0-9a-f]{32,}") == []


def test_secrets_are_masked(table):
    docs = corpus(table, ["my password: hunter2hunter2!", "token: short", None, ""])
    out = secret_scan.mask_secrets(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {0: "my <assign>!", 1: "token: short", 2: None, 3: ""}


def test_private_keys_are_masked_whole(table):
    # These keys are made up for the test.
    body = "\n".join(["MIIEowIBAAKCAQEA" + "q7Rz+/Xk" * 6] * 400 + ["Zm9v+w=="])
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    info = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "0A" * 16
    escaped = body.replace("\n", "\\n")
    texts = {f"a {begin}\n{body}\n{end} b": "a <private_key> b", f"{begin}\n{info}\n\n{body}\n{end}\n": "<private_key>\n",
             f"{begin}\n{body}\nThe end of it": "<private_key>\nThe end of it", f"{begin}\r\n{info}\r\n\r\n{body}": "<private_key>",
             f'secret: "{begin}\\n{escaped}\\n{end}\\n"': 'secret: "<private_key>\\n"', f"{begin} {body[:64]} is short": "<private_key> is short",
             f"{begin}\n{body}\n{begin}\n{body}\n{end}": "<private_key>\n<private_key>", f"A key starts with {begin} as a rule": "A key starts with <private_key> as a rule"}
    docs = corpus(table, list(texts))
    assert {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()} == dict(enumerate(texts.values()))
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "private_key"] for r in secret_scan.find_secrets(docs).collect()}
    assert spans[0] == [(2, len(list(texts)[0]) - 2)]


# ---- licences ----

def test_licence_labels_depend_on_the_document_alone(table):
    # Made-up notices: one misses its end, and other documents make its words common or rare.
    texts = ["Redistribution and use in source and binary forms is forbidden.",
             "Redistribution and use in source and binary forms, with or without modification, are permitted.",
             "Permission is hereby granted, free of charge, to any person obtaining a copy"]
    for others in ([], ["No modification permitted here."] * 38, ["redistribution source binary forms"] * 40):
        got = {r.doc_id: r for r in licenses.find_licences(corpus(table, texts + others)).collect()}
        assert [got[i].labels for i in range(3)] == ["", "bsd", "mit"] and got[1].score == 1 and got[0].score < 1


def test_licences_are_found_in_place(table):
    texts = ["Released under the MIT License.", "!MIT\nlicense mit license", "general license public", None, "", "... ",
             "GNU General Public License", "MIT x license", "Licensed under CC BY-NC 4.0.", words(5000) + " Apache License"]
    got = {r.doc_id: r for r in licenses.find_licences(corpus(table, texts)).collect()}
    assert [(got[i].places, got[i].first_word, got[i].last_word, got[i].phrase_labels) for i in range(len(texts))] == [
        (1, 3, 3, "mit"), (2, 0, 2, "mit"), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""),
        (1, 1, 1, "gpl"), (0, None, None, ""), (0, None, None, ""), (1, 5000, 5000, "apache")]
    assert [got[i].n_words for i in range(9)] == [5, 4, 3, 0, 0, 0, 4, 3, 7]
    assert got[8].labels == "cc-by-nc" and all(0 <= r.score <= 1 for r in got.values())


# ---- quality ----

def test_quality_tells_shouting_from_prose(table):
    texts = [words(80) + "." if i % 2 else words(80).upper().replace(" ", "!! ") for i in range(200)] + [None, ""]
    docs = corpus(table, texts)
    labels = table([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, labels).collect()}
    held_out = {r.doc_id for r in docs.where(quality.held_out()).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(i % 2) for i in held_out if i < 200]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.keep_good(docs, labels.limit(0)).count() == len(texts)


# ---- near-duplicates ----

def edited(text, share):
    return " ".join(RANDOM.choice(VOCABULARY) if RANDOM.random() < share else w for w in text.split())


def test_near_duplicates_match_all_pairs(table):
    base = words(200)
    texts = [base, base.upper(), *(edited(base, 0.02) for _ in range(40)), *(words(60) for _ in range(20)), None, "", " \n",
             "two words", "two  WORDS", "a b c d e", "a b c d e f", base + " " + words(1), words(20_000)]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = min(component[i], component[j])
    got = near_duplicates.find_near_duplicates(corpus(table, texts)).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), component[i], component[i] == i) for i in range(len(texts))]
    kept = near_duplicates.drop_near_duplicates(corpus(table, texts))
    assert {r.doc_id for r in kept.collect()} == {c for c in component}


def test_one_row_stays_of_rows_delivered_twice(table):
    texts = [(7, words(50)), (5, words(50)), (None, words(50)), (9, None), (5, words(50))]
    copy = (3, texts[0][1].upper())
    docs = table([*texts, copy, *texts], "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([copy, *texts[1:], texts[3]], key=repr)


def test_no_documents(table):
    none = table([], DOCUMENTS)
    assert near_duplicates.find_near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated(none).count() == 0
    assert secret_scan.find_secrets(none).count() == 0
    assert licenses.find_licences(none).count() == 0
    assert mixture.mix(none).count() == 0


# ---- repeated passages ----

def test_repeats_match_a_plain_search(table):
    passage = words(130)
    texts = [f"{words(90)} {passage} {words(20)}", f"{passage} ü", words(300), None, "", "ab" * 600, "x" * 399, "x" * 399, "y" * 401,
             f"{words(40)} {passage[:450]}"]
    data = [(t or "").encode() for t in texts]
    places = {}
    for d, text in enumerate(data):
        for i in range(len(text) - 399):
            places.setdefault(text[i:i + 400], []).append((d, i))
    covered = [np.zeros(len(text), dtype=bool) for text in data]
    for found in places.values():
        for d, i in found if len(found) > 1 else []:
            covered[d][i:i + 400] = True
    for row in repeated_passages.remove_repeated(corpus(table, texts)).collect():
        text = data[row.doc_id]
        assert row.n_bytes == len(text)
        assert bytes(row.kept) == bytes(b for b, c in zip(text, covered[row.doc_id]) if not c)


def test_registered_columns_of_repeats(table, tmp_path):
    passage = words(150)
    texts = [f"{words(30)} {passage}", f"{passage} {words(9)}", "ü" * 150, None, "", "ab" * 600]
    corpus(table, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spans = repeated_passages.remove_repeated(corpus(table, texts)).collect()
    got = {r.doc_id: r for r in repeated_passages.documents_without_repeats(table([], "x int").sparkSession, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for r in spans:
        row, text = got[r.doc_id], (texts[r.doc_id] or "").encode()
        kept, end = b"", 0
        for s in r.spans:
            kept, end = kept + text[end:s.start], s.end
        kept += text[end:]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), len(text) - len(kept), len(r.spans))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert [got[i].n_spans for i in range(6)] == [1, 1, 0, 0, 0, 1]


def test_passages_of_fifty_words_are_counted(table):
    short = " ".join(RANDOM.choices(["ab", "c", "de", "f", "gh"], k=50))  # well under 400 bytes
    texts = [f"{words(70)} {short}\t{words(3)}", f"{words(2)}\n{short.replace(' ', '  ')}", words(200), f"{words(60)} {' '.join(short.split()[:31])} {words(60)}",
             None, "", words(50), words(49)]
    got = {r.doc_id: r.n_shared for r in repeated_passages.remove_repeated(corpus(table, texts)).collect()}
    assert got[0] > 0 and got[1] > 0
    assert [got[i] for i in range(2, 8)] == [0] * 6


# ---- mixture ----

def test_targets_share_by_weight_up_to_the_cap(table):
    sizes = table([("a", 10), ("b", 1000), (None, 500), ("c", 90)], "source string, size long")
    got = {r.source: r.target for r in mixture.source_targets(sizes).collect()}
    # Weights a 1, b 2, c 3, null 1; a and c are full at 3 times their size, b and null share the rest 2 to 1.
    assert got == pytest.approx({"a": 30, "c": 270, "b": 1300 * 2 / 3, None: 1300 / 3})


def test_mix_meets_its_targets(table, rows):
    docs = table([(i, words(RANDOM.randint(0, 40)), RANDOM.choice(["a", "b", None])) for i in range(900)], "doc_id long, text string, source string")
    mixed = mixture.mix(docs)
    assert mixed.columns == docs.columns and rows(mixed) == rows(mixture.mix(docs.repartition(7)))
    size = lambda df: {r[0]: r[1] for r in df.selectExpr("source", "size(filter(split(text, ' '), w -> w != '')) n").groupBy("source").sum("n").collect()}
    before, after = size(docs), size(mixed)
    total, weights = sum(before.values()), {"a": 1, "b": 2, None: 3}
    assert all(abs(after[s] - total * w / 6) <= 40 for s, w in weights.items())


def test_each_document_has_its_own_chance(table):
    docs = table([(i, words(8 if i % 2 else 128), RANDOM.choice("abc")) for i in range(6000)], "doc_id long, text string, source string")
    sizes = docs.select("doc_id", "source", count_spaced_words(F.col("text")).alias("size"), mixture.length_class(F.col("text")).alias("class"),
                        mixture.draw("doc_id", "text").alias("draw"))
    plan = mixture.source_plan(sizes)
    per_class = {}
    for r in mixture.with_copies(sizes, plan).collect():
        per_class.setdefault((r.source, r["class"]), []).append(r.copies)
    for p in plan.where("words > 4000").collect():
        copies = per_class[p.source, p["class"]]
        assert {p.copies} <= set(copies) <= {p.copies, p.copies + 1}
        assert sum(copies) / len(copies) == pytest.approx(p.copies + p.chance, abs=0.08)
    by_class = {(p.source, p["class"]): p.copies + p.chance for p in plan.collect()}
    assert all(by_class[s, c] <= copies + 1e-9 <= 3 + 1e-9 for (s, c2), copies in by_class.items() for c in range(c2) if (s, c) in by_class)
    for source in "abc":
        rows = plan.where(F.col("source") == source).collect()
        assert sum((p.copies + p.chance) * p.words for p in rows) == pytest.approx(rows[0].target)


def test_pareto_order_equals_sorting_by_odds(table):
    rows = [(i, i % 5 + 1, RANDOM.randrange(1 << 52), RANDOM.choice(["a", None]), RANDOM.randint(0, 60)) for i in range(700)]
    sizes = table(rows, "doc_id long, class int, draw long, source string, size long")
    plan = mixture.source_plan(sizes)
    planned = {(p.source, p["class"]): p for p in plan.collect()}
    expected = {}
    for source in ("a", None):
        order = []
        for doc_id, group, number, of, size in rows:
            p = planned[of, group]
            if of == source:
                expected[doc_id] = p.copies
                if p.chance > 0:
                    share = (number + 0.5) / 2 ** 52
                    order.append((share / (1 - share) / (p.chance / (1 - p.chance)), doc_id, size))
        rest = sum(p.chance * p.words for (s, _), p in planned.items() if s == source)
        total = 0
        for _, doc_id, size in sorted(order):
            if total + size / 2 > rest:
                break
            expected[doc_id] += 1
            total += size
    assert {r.doc_id: r.copies for r in mixture.with_copies(sizes, plan).collect()} == expected
