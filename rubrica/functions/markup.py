"""The two steps that need Python: HTML parsing and Python dict literals.

Both are Arrow-batched pandas UDFs over one column. Callers pass null for rows
that need no Python (text without markup or entities, cells that are null), so
the UDF work scales with the damaged rows only.
"""

from __future__ import annotations

import ast
import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

# A tag has a name right after the bracket, and attributes with values or none, so that
# "x < 5 dan y > 3" and "a <b dan c> d" are text.
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\s+[\w:-]+\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'<>]+))*)\s*(/?)>""")
COMMENT = re.compile(r"<!--.*?-->|<!doctype[^>]*>", re.S | re.I)
LINES = frozenset("br p div li ul ol tr table h1 h2 h3 h4 h5 h6".split())
WITHOUT_END = frozenset("br hr img input link meta wbr".split())
UNSEEN = re.compile(r"katex-html", re.I)


def _shows(name: str, attributes: str, shown: bool) -> bool:
    """Whether the text inside an element is part of what a reader should get."""
    if name == "annotation":
        return "application/x-tex" in attributes
    return shown and name not in ("script", "style", "math") and not UNSEEN.search(attributes)


def _readable(text: str) -> str:
    """The text between tags, with line breaks for blocks and formulas as $TeX$."""
    out, open_elements, end = [], [("", True)], 0
    for tag in TAG.finditer(text):
        if open_elements[-1][1]:
            out.append(text[end:tag.start()])
        end = tag.end()
        closing, name, attributes, empty = tag[1], tag[2].lower(), tag[3], tag[4]
        shown = open_elements[-1][1]
        if name == "annotation" and (shown if closing else _shows(name, attributes, shown)):
            out.append("$")
        elif name in LINES and shown:
            out.append("\n")
        if closing:
            # An end tag closes what was left open inside it; one without a start closes nothing.
            at = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), None)
            del open_elements[len(open_elements) if at is None else at:]
        elif not empty and name not in WITHOUT_END:
            open_elements.append((name, _shows(name, attributes, shown)))
    return "".join(out) + (text[end:] if open_elements[-1][1] else "")


def markup_to_text(text: str) -> str:
    """Readable text of HTML. Tags may have been escaped once, so they are looked for again after decoding."""
    for _ in range(2):
        text = html.unescape(_readable(COMMENT.sub("", text)))
        if not TAG.search(text):
            break
    return text


@pandas_udf(StringType())
def _markup_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else markup_to_text(t))


def parse_markup(col: Column) -> Column:
    """HTML entities and tags resolved; rows without '&' or '<' skip Python entirely."""
    needs = col.contains("&") | col.contains("<")
    return F.when(needs, _markup_udf(F.when(needs, col))).otherwise(col)


FEEDBACK_KEY = "Feedback"


def feedback_from_literal(cell: str) -> tuple[str, str | None]:
    """('dict', value) / ('missing_key', '') / ('fallback', None) for one dict-literal cell."""
    try:
        value = ast.literal_eval(cell)
    except Exception:
        # Anything that is not a readable Python literal falls back to the plain column.
        return "fallback", None
    if not isinstance(value, dict):
        return "fallback", None
    if FEEDBACK_KEY not in value:
        return "missing_key", ""
    found = value[FEEDBACK_KEY]
    if found is None:
        return "dict", None
    return "dict", _valid(found if isinstance(found, str) else str(found))


def _valid(text: str) -> str:
    """Surrogate escapes, two to a character as JSON writes them, as that character; a lone one as U+FFFD."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


@pandas_udf(StructType([StructField("source", StringType()), StructField("feedback", StringType())]))
def _literal_udf(cells: pd.Series) -> pd.DataFrame:
    parsed = [("fallback", None) if c is None else feedback_from_literal(c) for c in cells]
    return pd.DataFrame(parsed, columns=["source", "feedback"])


def extract_feedback(cell: Column, fallback: Column) -> Column:
    """struct(feedback, source): the 'Feedback' value of a dict-literal cell, or the
    fallback text when the cell is null, unreadable or not a dict."""
    parsed = _literal_udf(cell)
    use_fallback = cell.isNull() | (parsed["source"] == "fallback")
    source = F.when(cell.isNull(), F.lit("fallback")).otherwise(parsed["source"])
    feedback = F.when(use_fallback, fallback).otherwise(parsed["feedback"])
    return F.struct(feedback.alias("feedback"), source.alias("source"))
