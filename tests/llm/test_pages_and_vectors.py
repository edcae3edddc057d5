"""Operators on URLs, pages and embeddings. All pages and addresses are made up for the tests."""

import math
import random

import numpy as np
import pytest

from rubrica.llm import embedding_links, page_text, url_rules
from rubrica.llm.components import connected_components

RANDOM = random.Random(4)


def sentence(n=12):
    return " ".join("".join(RANDOM.choices("abcdefghij", k=5)) for _ in range(n))


# ---- URL rules ----

def test_longest_rule_decides(table):
    urls = {"https://www.EXAMPLE.com/en/1?x#y": ("www.example.com/en/", "allow"), "http://a.example.com/en/": ("example.com/en/", "block"),
            "http://example.com/en": ("com/", "allow"), "http://notexample.com/en/": ("com/", "allow"), "ftp://x.net/es/": ("net/es/", "block"),
            "http://x.net/de/": (None, "allow"), "http://com": (None, "allow"), "no address": (None, "allow"), None: (None, "allow"),
            "": (None, "allow"), "http://" + "a." * 3000 + "com/" + "b" * 50_000: ("com/", "allow")}
    pages = table([(u, "h", "r") for u in urls] * 3, "url string, host string, rule string")
    rules = table(list(url_rules.RULES), "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 3 * len(urls)
    assert all((r.judged.rule, r.judged.verdict) == urls[r.url] and r.host == "h" for r in got)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_a_rule_for_and_against_blocks(table):
    rules = table([(*url_rules.RULES[0][:2], "allow"), (*url_rules.RULES[0][:2], "block")], "host string, path string, verdict string")
    address = "http://" + "".join(url_rules.RULES[0][:2])
    pages = table([(address,), ("http://b.org/x",)], "url string")
    assert {r.url: r.judged.verdict for r in url_rules.judge_urls(pages, rules).collect()} == {address: "block", "http://b.org/x": "allow"}


def test_cascade_has_no_mistakes(table):
    keys = table([(f"site{i}.org/",) for i in range(6000)], "key string").select(url_rules.key_hashes(url_rules.F.col("key")).alias("h")).select("h.*")
    rows = np.array([tuple(r) for r in keys.collect()], dtype=np.int64)
    listed = keys.sparkSession.createDataFrame([tuple(map(int, r)) for r in rows[:500]], keys.schema)
    others = keys.sparkSession.createDataFrame([tuple(map(int, r)) for r in rows[500:]], keys.schema)
    filters = url_rules.build_cascade(listed, others)
    found = url_rules.in_cascade(filters, rows[:, 0].copy(), rows[:, 1].copy())
    assert found[:500].all() and not found[500:].any() and len(filters) > 1


# ---- pages ----

def test_article_without_furniture(table):
    page = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><header>Logo</header>"
            "<nav><ul><li>Home</li></ul></nav><div class='ad'>Buy<div>now</div></div><article><h1>Head &amp; line</h1><p>One <b>two\n  three<br>four"
            "<p>F&uuml;nf &lt;6&gt;</p><form>Name</form><div id=comments><p>First!</p></div><p>End</article><aside>More</aside><footer>&copy; x</footer></body></html>")
    pages = table([(1, "http://a.org/", page, "t"), (2, None, None, "t"), (3, "", "", "t"), (4, "x", "<p>" + "w " * 20_000, "t")],
                  "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got[1] == "Head & line\n\nOne two three four\n\nFünf <6>\n\nEnd"
    assert got[2] == got[3] == "" and len(got[4]) == 39_999


def test_articles_are_kept_inside_marked_elements():
    article = "<article><h1>Head</h1><div class='elementor-widget'>One</div><p>Two words</p></article>"
    expected = (["Head", "One", "Two words"], True)
    comments = "<section class='comments'><article>First!</article><article>Second, which is a long one</article></section>"
    for page in (f"<div class='layout has-sidebar'>{article}</div>", f"<form id=all><div>{article}{comments}</div></form>",
                 f"<div class=widget>{article}</div><footer>x</footer>", article + comments,
                 article.replace("</article>", f"{comments}</article>") + "<p>More", f"<div>{article[:-10]}</div></article>"):
        assert page_text.page_blocks(page) == expected, page
    assert page_text.page_blocks(f"<div>{'Text ' * 9}</div>{comments}") == ([("Text " * 9).strip()], False)
    assert page_text.page_blocks("<article>a<p class=ad>b<p>c<span class=ad><span>d</span>e</span>f</article>") == (["a", "c", "f"], True)


def test_furniture_with_longer_names():
    for mark in ("commentlist", "comments-list", "site-footer-wrap", "cookie-consent-banner", "x comment"):
        page = f"<article><p>Text</p><div class='{mark}'><p>Not text</p></div></article>"
        assert page_text.page_blocks(page) == (["Text"], True), mark
    for name in ("has-comments", "no-footer-gap", "commentary", "uncommented"):
        assert page_text.page_blocks(f"<article><div class={name}>Text</div></article>") == (["Text"], True), name


def test_shared_words_equal_a_plain_count():
    for pages in (1, 3, 5, 8):
        texts = [[RANDOM.choice("ab") for _ in range(RANDOM.randrange(60))] + list("0123456789") * (i % 3 > 0) for i in range(pages)]
        runs = [{tuple(t[i:i + 8]) for i in range(len(t) - 7)} for t in texts]
        for text, covered in zip(texts, page_text.shared_words(texts)):
            want = [any(sum(tuple(text[i:i + 8]) in r for r in runs) >= max(3, pages // 2 + 1)
                        for i in range(max(0, at - 7), min(at, len(text) - 8) + 1)) for at in range(len(text))]
            assert covered.tolist() == want


def test_a_large_host_is_compared_in_parts(table, monkeypatch):
    monkeypatch.setattr(page_text, "COMPARED_PAGES", 20)
    shared, own = sentence(), [sentence(9) for _ in range(200)]
    pages = [(i, "http://a.org/x", f"<p>{shared}</p><p>{own[i]}</p>") for i in range(200)]
    got = page_text.extract_text(table(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict(enumerate(own))
    assert page_text.extract_text(table([], "page_id long, url string, html string")).count() == 0


def test_stray_quotes_end_with_their_tag():
    page = """<article><p>One <a href="x"">two</a> three</p><p title='a > b'>four</p><p class="b">five <b'>six</b></p></article>"""
    assert page_text.page_blocks(page) == (["One two three", "four", "five six"], True)


def test_pages_without_article_lose_what_their_host_repeats(table):
    shared, own = sentence(), [sentence(20) for _ in range(5)]
    pages = [(i, "http://a.org/" if i < 4 else "http://b.org/", f"<div>{shared}</div><div>{own[i]}</div>") for i in range(5)]
    pages.append((5, "http://a.org/", pages[0][2]))
    got = {r.page_id: r.text for r in page_text.extract_text(table(pages, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in (1, 2, 3)] == own[1:4]
    assert got[4] == f"{shared}\n\n{own[4]}"
    assert got[0] == got[5] == own[0]  # a page published twice keeps its text


def test_only_what_most_pages_of_a_host_share_is_boilerplate(table):
    shared, phrase, own = sentence(), sentence(9), [sentence(20) for _ in range(9)]
    pages = [(i, "http://a.org/", f"<article><p>{own[i]}<p>{phrase if i < 3 else i}<p>{shared}</article>") for i in range(7)]
    pages += [(i, "http://b.org/", f"<div>{own[7]}</div><div>{i}</div>") for i in (7, 8)]  # two near-copies without an article
    got = {r.page_id: r.text for r in page_text.extract_text(table(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"{own[i]}\n\n{phrase if i < 3 else i}" for i in range(7)}, 7: f"{own[7]}\n\n7", 8: f"{own[7]}\n\n8"}


# ---- embeddings ----

def test_links_match_all_pairs(table):
    random_ = np.random.default_rng(1)
    centres = random_.normal(size=(30, 16))
    vectors = [c + random_.normal(size=16) * s for c in centres for s in (0.1, 0.2, 0.3, 0.4)] + [centres[0]] * 40
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] * 16, [None] * 16, [1.0] * 3]
    rows += [(1000 + i, v, "x") for i, v in enumerate(odd)]
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    got = {r.vec_id: r for r in embedding_links.link_embeddings(table(rows, "vec_id long, embedding array<double>, near string")).collect()}
    assert len(got) == len(rows)
    found = sum(got[i].n_links for i in range(len(x)))
    assert 0.98 * linked.sum() <= found <= linked.sum()
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    assert embedding_links.link_embeddings(table([], "vec_id long, embedding array<double>")).count() == 0


def test_vectors_of_every_length_are_linked(table):
    random_ = np.random.default_rng(3)
    rows = [(n * 100 + i, (np.r_[np.ones(n), -np.ones(n)] + random_.normal(size=2 * n) * 0.05).tolist()) for n in (2, 8, 16) for i in range(20)]
    rows += [(5000, [3.0, 1.0]), (5001, [3.0, 1.0]), (5002, [3.0, 1.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.link_embeddings(table(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {**{k: (19, k // 100 * 100) for k, _ in rows[:60]}, 5000: (1, 5000), 5001: (1, 5000), 5002: (0, 5002)}


def test_links_within_a_large_cluster(table):
    random_ = np.random.default_rng(2)
    vectors = random_.normal(size=(1800, 64))
    vectors[::2] = vectors[0] + vectors[::2] * 0.1  # half of all are near-copies, none of them equal
    x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.9).sum() - len(x)
    links = embedding_links.link_embeddings(table([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    assert 0.99 * linked <= links.agg({"n_links": "sum"}).first()[0] <= linked


def test_components_of_chains_and_stars(table):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(300, 200), (200, 250), (7, 7), (200, 300)]
    got = {r.id: r.component_id for r in connected_components(table(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}, 200: 200, 250: 200, 300: 200}


@pytest.mark.parametrize("compared", [4, 512])
def test_pages_of_large_hosts_are_compared_as_a_whole(table, rows, monkeypatch, compared):
    monkeypatch.setattr(page_text, "COMPARED_PAGES", compared)
    # Made-up pages: one line stands on 21 of 40 pages, another one on 20.
    lines = {"most": "read our terms before you use any of this", "half": "call the desk on weekdays from nine to five"}
    data = [(k, "http://a.example/", f"<article><p>own{k} text{k}</p><p>{lines['most'] if k < 21 else lines['half'] if k < 41 else ''}</p></article>")
            for k in range(40)] + [(99, "http://b.example/", f"<p>{lines['most']}</p>")]
    data[0] = (0, "http://a.example/", f"<article><p>own0 text0</p><p>{lines['most']}</p><p>{lines['half']}</p></article>")
    found = page_text.extract_text(table(data, "page_id bigint, url string, html string"))
    want = [(k, u, f"own{k} text{k}" + (f"\n\n{lines['half']}" if k == 0 or k >= 21 else "")) for k, u, _ in data[:-1]]
    assert rows(found) == sorted([*want, (99, "http://b.example/", lines["most"])], key=repr)
