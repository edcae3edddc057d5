"""Text repair: damaged and healthy texts, display forms, literal cells."""

import time

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rubrica.functions import markup
from rubrica.plans import texts, texts_sql
from rubrica.sources.tables import Tables
from tests.oracle import assert_matches, duck


def run(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r.out for r in df.orderBy("i").select(fn(F.col("t")).alias("out")).collect()]


def test_markup_drops_katex_html_and_scripts():
    # A made-up KaTeX rendering for the test.
    html_text = ('<p>Hitung <span class="katex"><span class="katex-mathml"><math><semantics><mn>1</mn>'
                 '<annotation encoding="application/x-tex">\\frac{1}{2}</annotation></semantics></math></span>'
                 '<span class="katex-html" aria-hidden="true"><span>1</span><br><span>2</span></span></span>'
                 ' dari 8</p><script>var x = 1;</script>')
    assert markup.markup_to_text(html_text).strip() == "Hitung $\\frac{1}{2}$ dari 8"


def test_extract_feedback_cells():
    # Made-up dict-literal cells for the test, including broken ones.
    assert markup.feedback_from_literal("{'Feedback': 'hi'}") == ("dict", "hi")
    assert markup.feedback_from_literal("{'x': 1}") == ("missing_key", "")
    assert markup.feedback_from_literal("{bad") == ("fallback", None)
    assert markup.feedback_from_literal("{'Feedback': None}") == ("dict", None)
    assert markup.feedback_from_literal("{'feedback': 'lower'}") == ("missing_key", "")
    assert markup.feedback_from_literal("{'Feedback': 3}") == ("dict", "3")
    assert markup.feedback_from_literal("['Feedback']") == ("fallback", None)
    assert markup.feedback_from_literal('{"Feedback": "a\\nb"}') == ("dict", "a\nb")
    assert markup.feedback_from_literal("{'Feedback': '\\ud83d\\ude00 \\ud83d'}") == ("dict", "\U0001f600 \ufffd")


def test_extract_feedback_job(spark, sf001):
    rows = {r.row_id: r for r in texts.extract_feedback(spark, sf001).collect()}
    src = {r.row_id: r for r in Tables(spark, sf001).feedback_items.collect()}
    assert set(rows) == set(src)
    for k, r in src.items():
        out = rows[k]
        if r.dict_generated_feedback is None:
            assert (out.feedback, out.source) == (r.Generated_Feedback, "fallback")
        else:
            kind, value = markup.feedback_from_literal(r.dict_generated_feedback)
            assert out.source == kind
            assert out.feedback == (r.Generated_Feedback if kind == "fallback" else value)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_detect_math_matches_sql(spark, sf001, odd_dir, which):
    base = sf001 if which == "sf0.01" else odd_dir
    assert_matches(texts.detect_math(spark, base), texts_sql.DETECT_MATH, base, duck(base))


def test_review_table_covers_every_assigned_sample_item(spark, sf001):
    from rubrica.plans import review
    table = texts.review_table(spark, sf001)
    sessions = review.open_review_sessions(spark, sf001)
    got = {(r.teacher_name, r.dataset_name, r.item_id, r.status) for r in table.collect()}
    want = {(r.teacher_name, r.dataset_name, r.item_id, r.status) for r in sessions.collect()}
    assert got == want
    labels = table.select("label", "item_id", "status").collect()
    assert all(r.label.startswith(f"#{r.item_id} | ") and r.label.endswith(r.status) for r in labels)


PIECES = list("<>&;#/\\\n\r\t *${}()[]+-=0123456789abcfrtimesdivldotsx") + [
    "\u200b", "\u00d7", "\u00f7", "\u00a0", "<br>", "&amp;", "&#x27;", "<math>", "</p>", "\\frac", "katex-html",
    '<span class="katex-html">', "<annotation encoding=\"application/x-tex\">"]
texts_st = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=40).map("".join))
