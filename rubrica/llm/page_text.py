"""Main text of web pages: the article, without what most pages of its host share.

Markup settles most text: menus, footers, adverts and the like go, the text of an
article stays, or all the rest where a page marks no article. Then the pages of a host
are compared in a suffix array of their words: long strings that stand on most pages are
boilerplate. Text that only some pages share stays, since an article may rightly be
published twice.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rubrica.llm.storage import written

SHARED_WORDS = 8
# Boilerplate stands on more than half of a host's pages, and on so many at least.
SHARED_PAGES = 3
# Pages of a host that are compared at a time. A larger host is dealt out by page. What stands on most of its pages
# stands on most pages of one part at least; such strings are then counted on all pages.
COMPARED_PAGES = 512
# Elements whose text is never part of an article.
FURNITURE = frozenset("nav footer aside form button select dialog menu title iframe object".split())
# Names in class, id or role that mark such elements.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promoted related search share sharing sidebar signup social sponsor sponsored subscribe widget "
    "ad-banner ad-container ad-slot ad-wrapper adsbygoogle comment-form comment-list comments-area cookie-banner "
    "cookie-bar cookie-consent cookie-notice disqus_thread main-menu main-nav nav-menu newsletter-signup page-footer "
    "related-articles related-posts search-form share-buttons sidebar-widget site-footer site-header site-nav "
    "social-links social-share widget-area".split())
# Parts of longer names that mark them too, unless the name only says that a page has or lacks such elements.
MARKING_PARTS = re.compile(r"(?!has-|no-|with-)(?:[^ ]*[-_])?(?:comments?(?:list)?|cookies?|consent|footer|gdpr)(?:[-_][^ ]*)?")
BLOCKS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li "
    "main ol p pre section summary table tbody tfoot thead tr ul".split())
BOXES = BLOCKS | FURNITURE | {"td", "th"}
# Elements that end where the next of their kind begins.
SIBLINGS = frozenset("p li dt dd tr td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^=>]++|=(?:\s*+(?:"[^"]*"|'[^']*'))?+)*+)>""", re.S | re.I)
MARKED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    marks = " ".join(a or b or c for a, b, c in MARKED.findall(attributes)).lower()
    return any(name in MARKS or MARKING_PARTS.fullmatch(name) for name in marks.split())


def page_blocks(page: str) -> tuple[list[str], bool]:
    """Text blocks of a page in order, and whether they are those of a marked article.

    Furniture is left out with all that it holds, articles included. If every article of a
    page stands in furniture, the main one is the longest of those in the fewest such
    elements; it counts unless there is more text outside.
    """
    found, buffer = [], []  # found: text with the innermost furniture and the article around it, 0 for none
    stack = []  # open elements, with the furniture and article around them
    depths, homes = [0], [0]  # of furniture: how many such elements it is in; of articles: the furniture around
    furniture = article = end = 0

    def close() -> None:
        found.append((furniture, article, "".join(buffer)))
        buffer.clear()

    def leave(place: int) -> None:
        nonlocal furniture, article
        close()
        _, furniture, article = stack[place]
        del stack[place:]

    for tag in TAG.finditer(page):
        buffer.append(page[end:tag.start()])
        end = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close()
        elif name in ("td", "th", "br"):
            buffer.append(" ")
        if tag[2]:
            place = _opened(stack, name)
            if place is not None:
                leave(place)
            continue
        if stack and (stack[-1][0] == name and name in SIBLINGS or stack[-1][0] == "p" and name in BLOCKS):
            leave(len(stack) - 1)
        if name in VOID or tag[4].endswith("/"):
            continue
        marked = _is_furniture(name, tag[4], article > 0)
        if marked or name in BOXES or stack and stack[-1][0] == name:
            stack.append((name, furniture, article))
        if marked:
            close()
            depths.append(depths[furniture] + 1)
            furniture = len(depths) - 1
        elif name in ("article", "main") and (not article or homes[article] != furniture):
            homes.append(furniture)
            article = len(homes) - 1
    buffer.append(page[end:])
    close()

    def texts(kept: Callable[[int, int], bool]) -> list[str]:
        blocks = (" ".join(html.unescape(text).split()) for f, a, text in found if kept(f, a))
        return [b for b in blocks if b]

    main = texts(lambda f, a: not f and a > 0)
    if main:
        return main, True
    rest = texts(lambda f, a: not f)
    sizes = Counter()
    for f, a, text in found:
        if a and f and homes[a] == f:
            sizes[a] += len(" ".join(text.split()))
    if any(sizes.values()):
        longest = min((a for a in sizes if sizes[a]), key=lambda a: (depths[homes[a]], -sizes[a]))
        if sizes[longest] >= sum(map(len, rest)):
            return texts(lambda f, a: a > 0 and f == homes[a] == homes[longest]), True
    return rest, False


def _opened(stack: list[tuple[str, int, int]], name: str) -> int | None:
    """Place of the open element that an end tag closes. Most tags can't close an article outside furniture."""
    if name not in BOXES:
        return len(stack) - 1 if stack and stack[-1][0] == name else None
    for place in range(len(stack) - 1, -1, -1):
        opened, furniture, _ = stack[place]
        if opened == name:
            return place
        if opened in ("article", "main") and not furniture and name not in ("article", "main", "body", "html"):
            return None
    return None


@F.arrow_udf(T.BinaryType())
def _packed_blocks(pages: pa.Array) -> pa.Array:
    """The blocks of each page, one a line and compressed for the way to the other pages of the host."""
    return pa.array([zlib.compress("\n".join(page_blocks(p or "")[0]).encode(), 1) for p in pages.to_pylist()], pa.binary())


def _ranked(pages: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank of the SHARED_WORDS words from each word on, the number of pages with each rank, and where pages end.

    The pages' words are one text with a different mark after each page. Its suffixes are
    ranked by their first 1, 2, 4 ... words, as in the building of a suffix array, until
    those of equal rank share SHARED_WORDS words.
    """
    sizes = np.array([len(words) + 1 for words in pages])
    numbers: dict[str, int] = {}
    text = [numbers.setdefault(w, len(numbers)) for words in pages for w in (*words, None)]
    owner = np.repeat(np.arange(len(pages)), sizes)
    rank = np.array(text, dtype=np.int64)
    ends = np.cumsum(sizes) - 1
    rank[ends] = len(numbers) + np.arange(len(pages))
    compared = 1
    while compared < SHARED_WORDS:
        step = min(compared, SHARED_WORDS - compared)
        following = np.append(rank[step:], np.zeros(step, dtype=np.int64))
        rank = np.unique(rank * (int(rank.max()) + 1) + following, return_inverse=True)[1]
        compared += step
    return rank, np.bincount(np.unique(rank * len(pages) + owner) // len(pages)), ends


def shared_words(pages: list[list[str]], strings: list[list[str]] | None = None) -> list[np.ndarray]:
    """Which words of each page belong to strings of SHARED_WORDS words or more that stand on most of the pages.

    For a part of a host, ``strings`` are those that stand on most pages of the whole host.
    """
    rank, on_pages, ends = _ranked(pages + (strings or []))
    shared = (on_pages >= SHARED_PAGES) & (2 * on_pages > len(pages))
    if strings is not None:
        shared[:] = False
        shared[rank[ends[len(pages):] - SHARED_WORDS]] = True
    starts = np.flatnonzero(shared[rank])
    covered = np.zeros(len(rank) + SHARED_WORDS, dtype=np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + SHARED_WORDS, -1)
    covered = np.cumsum(covered)[:len(rank)] > 0
    return [covered[end - len(words):end] for end, words in zip(ends, pages)]


def _blocks_and_words(table: pa.Table) -> tuple[list[list[str]], list[list[str]]]:
    pages = [zlib.decompress(b).decode().split("\n") for b in table["blocks"].to_pylist()]
    return pages, [[w for block in page for w in block.split(" ")] for page in pages]


def _is_part(table: pa.Table) -> bool:
    return table.num_rows > 0 and table["parts"][0].as_py() is not None


def _common_strings(table: pa.Table) -> pa.Table:
    """Strings of SHARED_WORDS words on most pages of one part of a host; none for a host in one piece."""
    found = []
    if _is_part(table):
        _, words = _blocks_and_words(table)
        rank, on_pages, ends = _ranked(words)
        text = [w for page in words for w in (*page, None)]
        ranks, places = np.unique(rank, return_index=True)
        common = places[2 * on_pages[ranks] > len(words)]
        inside = common + SHARED_WORDS <= ends[np.searchsorted(ends, common)]
        found = [" ".join(text[p:p + SHARED_WORDS]) for p in common[inside].tolist()]
    return pa.table({"host": pa.array([table["host"][0].as_py()] * len(found), pa.int64()), "string": pa.array(found, pa.string())})


def _counted_strings(table: pa.Table, strings: pa.Table) -> pa.Table:
    """On how many pages of one part of a host each of ``strings`` stands."""
    counts = []
    if table.num_rows and strings.num_rows:
        _, words = _blocks_and_words(table)
        rank, on_pages, ends = _ranked(words + [s.split(" ") for s in strings["string"].to_pylist()])
        counts = on_pages[rank[ends[len(words):] - SHARED_WORDS]] - 1
    strings = strings.slice(0, len(counts))
    return pa.table({"host": strings["in_host"], "string": strings["string"], "found": pa.array(counts, pa.int64())})


def _own_texts(table: pa.Table, strings: pa.Table | None = None) -> pa.Table:
    """Pages of one host without the words that most of them share; a page that is shared as a whole keeps them.

    For a part of a host, ``strings`` are those that most of the host's pages share.
    """
    pages, words = _blocks_and_words(table)
    shared = [()] * len(pages)
    if _is_part(table):
        shared = shared_words(words, [s.split(" ") for s in strings["string"].to_pylist()])
    elif len(pages) >= SHARED_PAGES:
        shared = shared_words(words)
    out = []
    for page, own, covered in zip(pages, words, shared):
        if np.any(covered) and not np.all(covered):
            ends = np.cumsum([block.count(" ") + 1 for block in page])
            page = [" ".join(w for w, c in zip(own[a:b], covered[a:b]) if not c) for a, b in zip((0, *ends), ends)]
        out.append("\n\n".join(block for block in page if block))
    return pa.table({"key": table["key"], "url": table["url"], "text": pa.array(out, pa.string())})


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per page: key, url and ``text``, the blocks of its main text parted by an empty line.

    Null and empty pages have an empty text. Pages without a host form a host of their own.
    Repeated rows count as pages each.
    """
    host = F.xxhash64(F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "://([^/?#]*)", 1)))
    large = written(pages.groupBy(host.alias("host")).agg(F.count("*").alias("pages")).where(F.col("pages") > COMPARED_PAGES)
                    .withColumn("parts", F.ceil(F.col("pages") / COMPARED_PAGES)), "large_hosts")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), _packed_blocks(page).alias("blocks"))
    part = F.pmod(F.xxhash64("key", "url"), F.coalesce("parts", F.lit(1)))
    # All steps read the pages from one and the same shuffle.
    dealt = rows.join(large.drop("pages"), "host", "left").withColumn("part", part).groupBy("host", "part")
    result = T.StructType([rows.schema["key"], rows.schema["url"], T.StructField("text", T.StringType())])
    if large.isEmpty():
        texts = dealt.applyInArrow(lambda table: _own_texts(table), result)
    else:
        def at_all_parts(strings: DataFrame) -> GroupedData:
            parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
            return strings.join(large, "host").select(F.col("host").alias("in_host"), parts.alias("in_part"), "string").groupBy("in_host", "in_part")

        common = dealt.applyInArrow(_common_strings, "host bigint, string string").distinct()
        counted = dealt.cogroup(at_all_parts(common)).applyInArrow(_counted_strings, "host bigint, string string, found bigint")
        shared = (counted.groupBy("host", "string").agg(F.sum("found").alias("found")).join(large.select("host", "pages"), "host")
                  .where((F.col("found") >= SHARED_PAGES) & (2 * F.col("found") > F.col("pages"))).select("host", "string"))
        texts = dealt.cogroup(at_all_parts(shared)).applyInArrow(_own_texts, result)
    return texts.select(F.col("key").alias(key), F.col("url").alias(url), "text")


def texts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the main text of every page and its length in characters."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
