"""Rating jobs against their reference SQL on the sf0.01 and odd tables."""

import pytest

from rubrica.plans import ratings, ratings_sql
from tests.oracle import assert_matches, duck

CASES = {
    "dedupe_submissions": (ratings.dedupe_submissions, ratings_sql.DEDUPE_SUBMISSIONS),
    "validate_annotations": (ratings.validate_annotations, ratings_sql.VALIDATE_ANNOTATIONS),
    "ingest_rating_submissions": (ratings.ingest_rating_submissions, ratings_sql.INGEST_RATING_SUBMISSIONS),
    "upsert_annotations": (ratings.upsert_annotations, ratings_sql.UPSERT_ANNOTATIONS),
    "annotation_history": (ratings.annotation_history, ratings_sql.ANNOTATION_HISTORY),
    "build_annotation_records": (ratings.build_annotation_records, ratings_sql.BUILD_ANNOTATION_RECORDS),
    "rejected_submission_summary": (ratings.rejected_submission_summary, ratings_sql.REJECTED_SUBMISSION_SUMMARY),
    "stale_annotation_snapshots": (ratings.stale_annotation_snapshots, ratings_sql.STALE_ANNOTATION_SNAPSHOTS),
    "label_ratings": (ratings.label_ratings, ratings_sql.LABEL_RATINGS),
    "export_annotations": (ratings.export_annotations, ratings_sql.EXPORT_ANNOTATIONS),
    "relink_annotations": (ratings.relink_annotations, ratings_sql.RELINK_ANNOTATIONS),
    "bulk_annotate": (ratings.bulk_annotate, ratings_sql.BULK_ANNOTATE),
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
