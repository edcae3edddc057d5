"""Review jobs against their reference SQL on the sf0.01 and odd tables."""

import pytest

from rubrica.plans import review, review_sql
from tests.oracle import assert_matches, duck

CASES = {
    "canonicalize_ids": (review.canonicalize_ids, review_sql.CANONICALIZE_IDS),
    "assign_item_numbers": (review.assign_item_numbers, review_sql.ASSIGN_ITEM_NUMBERS),
    "join_logs_tasks": (review.join_logs_tasks, review_sql.JOIN_LOGS_TASKS),
    "build_items_from_logs": (review.build_items_from_logs, review_sql.BUILD_ITEMS_FROM_LOGS),
    "build_review_catalog": (review.build_review_catalog, review_sql.BUILD_REVIEW_CATALOG),
    "stratified_sample": (review.stratified_sample_job, review_sql.STRATIFIED_SAMPLE),
    "infer_feedback_type": (review.infer_feedback_type, review_sql.INFER_FEEDBACK_TYPE),
    "distinct_item_ids": (review.distinct_item_ids, review_sql.DISTINCT_ITEM_IDS),
    "duplicate_item_ids": (review.duplicate_item_ids, review_sql.DUPLICATE_ITEM_IDS),
    "lookup_items": (review.lookup_items, review_sql.LOOKUP_ITEMS),
    "annotated_ids": (review.annotated_ids, review_sql.ANNOTATED_IDS),
    "completed_items": (review.completed_items, review_sql.COMPLETED_ITEMS),
    "pending_items": (review.pending_items, review_sql.PENDING_ITEMS),
    "attach_annotations": (review.attach_annotations, review_sql.ATTACH_ANNOTATIONS),
    "work_queue": (review.work_queue, review_sql.WORK_QUEUE),
    "queue_neighbors": (review.queue_neighbors, review_sql.QUEUE_NEIGHBORS),
    "open_review_sessions": (review.open_review_sessions, review_sql.OPEN_REVIEW_SESSIONS),
    "annotation_progress": (review.annotation_progress, review_sql.ANNOTATION_PROGRESS),
    "pending_workload_balance": (review.pending_workload_balance, review_sql.PENDING_WORKLOAD_BALANCE),
    "type_distribution": (review.type_distribution, review_sql.TYPE_DISTRIBUTION),
    "sort_item_ids": (review.sort_item_ids, review_sql.SORT_ITEM_IDS),
    "orphan_annotations": (review.orphan_annotations, review_sql.ORPHAN_ANNOTATIONS),
    "resolve_columns": (review.resolve_columns, review_sql.RESOLVE_COLUMNS),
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
