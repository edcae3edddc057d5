"""Reporting jobs against reference SQL, and the approximate ones against exact answers."""

import pytest
from pyspark.sql import functions as F
from rubrica.plans import insights, insights_sql
from rubrica.sources.tables import Tables
from tests.oracle import assert_matches, duck

CASES = {
    "model_rating_summary": (insights.model_rating_summary, insights_sql.MODEL_RATING_SUMMARY),
    "feedback_type_rating_summary": (insights.feedback_type_rating_summary,
                                     insights_sql.FEEDBACK_TYPE_RATING_SUMMARY),
    "rater_agreement": (insights.rater_agreement, insights_sql.RATER_AGREEMENT),
    "item_rating_coverage": (insights.item_rating_coverage, insights_sql.ITEM_RATING_COVERAGE),
    "teacher_rating_profile": (insights.teacher_rating_profile, insights_sql.TEACHER_RATING_PROFILE),
    "item_consensus_rating": (insights.item_consensus_rating, insights_sql.ITEM_CONSENSUS_RATING),
    "teacher_daily_activity": (insights.teacher_daily_activity, insights_sql.TEACHER_DAILY_ACTIVITY),
    "unmatched_logs": (insights.unmatched_logs, insights_sql.UNMATCHED_LOGS),
    "student_attempt_summary": (insights.student_attempt_summary, insights_sql.STUDENT_ATTEMPT_SUMMARY),
    "rating_drift": (insights.rating_drift, insights_sql.RATING_DRIFT),
    "compare_models_within_teachers": (insights.compare_models_within_teachers,
                                       insights_sql.COMPARE_MODELS_WITHIN_TEACHERS),
    "feedback_next_attempt": (insights.feedback_next_attempt, insights_sql.FEEDBACK_NEXT_ATTEMPT),
    "rater_self_agreement": (insights.rater_self_agreement, insights_sql.RATER_SELF_AGREEMENT),
    "item_text_changes": (insights.item_text_changes, insights_sql.ITEM_TEXT_CHANGES),
    "estimate_full_dataset_ratings": (insights.estimate_full_dataset_ratings, insights_sql.ESTIMATE_FULL_DATASET_RATINGS),
    "mark_bulk_ratings": (insights.mark_bulk_ratings, insights_sql.MARK_BULK_RATINGS),
    "feedback_word_ratings": (insights.feedback_word_ratings, insights_sql.FEEDBACK_WORD_RATINGS),
}


@pytest.fixture(scope="module")
def cons(sf001, odd_dir):
    return {"sf": (sf001, duck(sf001)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, cons, name, which):
    base, con = cons[which]
    job, sql = CASES[name]
    assert_matches(job(spark, base), sql, base, con)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_approx_coverage_within_five_percent(spark, cons, which):
    base, con = cons[which]
    got = {r.dataset_name: r for r in insights.approx_annotator_coverage(spark, base).collect()}
    exact = con.execute(f"""
        WITH s AS (SELECT DISTINCT * FROM rating_submissions),
        c AS (SELECT *, {insights_sql.strip_sql('teacher_name')} AS t FROM s)
        SELECT dataset_name, count(DISTINCT submission_id), count(DISTINCT t), count(DISTINCT (t, row_index))
        FROM c WHERE t <> '' GROUP BY dataset_name""").fetchall()
    assert len(exact) == len(got)
    for ds, saves, teachers, keys in exact:
        row = got[ds]
        assert row.saves == saves
        assert abs(row.est_teachers - teachers) <= 0.05 * teachers
        assert abs(row.est_keys - keys) <= 0.05 * keys


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_length_quantiles_within_bounds(spark, cons, which):
    base, _ = cons[which]
    rows = insights.feedback_length_quantiles(spark, base).collect()
    fi = Tables(spark, base).feedback_items.where(F.col("Generated_Feedback").isNotNull())
    lengths = {}
    for r in fi.select("dataset_name", F.length("Generated_Feedback").alias("n")).collect():
        lengths.setdefault(r.dataset_name, []).append(r.n)
    assert {r.dataset_name for r in rows} == set(lengths)
    for r in rows:
        xs = sorted(lengths[r.dataset_name])
        assert r.texts == len(xs) and r.max_len == xs[-1]
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in xs
            below = sum(x < v for x in xs) / len(xs)
            at_or_below = sum(x <= v for x in xs) / len(xs)
            assert below <= q + 0.01 and at_or_below >= q - 0.01
