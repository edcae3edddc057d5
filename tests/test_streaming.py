"""Streaming batch bodies: any batch boundaries, replays and restarts give the batch result."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rubrica.plans import ratings, review
from rubrica.sources.tables import Tables
from rubrica.sources.versioned import VersionedTable
from rubrica.streaming import log_items, progress, upserts
from tests.oracle import spark_rows


def batches(df, order, cuts):
    """Split ``df`` into consecutive ranges of ``order`` at the given quantile cuts."""
    bounds = df.approxQuantile(order, cuts, 0.0)
    edges = [None, *bounds, None]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(order) > lo)
        if hi is not None:
            part = part.where(F.col(order) <= hi)
        out.append(part)
    return out


@pytest.mark.parametrize("cuts", [[0.5], [0.1, 0.3, 0.35, 0.9]])
def test_log_items_any_boundaries_and_replay(spark, sf001, cuts):
    t = Tables(spark, sf001)
    root = tempfile.mkdtemp(prefix="log-items-")
    parts = batches(t.student_logs, "log_id", cuts)
    table = VersionedTable(spark, root)
    for i, part in enumerate(parts):
        log_items.append_log_batch(table, part, t.tasks, i)
        if i == 1:
            # A restarted stream replays its last batch.
            log_items.append_log_batch(VersionedTable(spark, root), part, t.tasks, i)
    assert spark_rows(log_items.read_items(spark, root)) == spark_rows(review.build_items_from_logs(spark, sf001))


@pytest.mark.parametrize("cuts", [[0.5], [0.2, 0.21, 0.6]])
def test_rating_upserts_equal_batch_ingest(spark, sf001, cuts):
    t = Tables(spark, sf001)
    root = tempfile.mkdtemp(prefix="upserts-")
    subs = t.rating_submissions.dropDuplicates(["submission_id"])
    for i, part in enumerate(batches(subs, "submission_id", cuts)):
        # Each batch is replayed by a restarted stream, and changes nothing then.
        upserts.RatingTables(spark, root, fold_every=2).apply(part, i)
        upserts.RatingTables(spark, root, fold_every=2).apply(part, i)
    want = ratings.ingest_rating_submissions(spark, sf001)
    assert spark_rows(upserts.read_annotations(spark, root, t.annotations)) == spark_rows(want)
    rejected = upserts.read_quarantine(spark, root)
    assert rejected.count() == rejected.select("submission_id").distinct().count()


def test_rating_upserts_ignore_older_saves(spark, sf001):
    t = Tables(spark, sf001)
    root = tempfile.mkdtemp(prefix="upserts-old-")
    subs = t.rating_submissions.dropDuplicates(["submission_id"])
    newer, older = batches(subs, "submission_id", [0.5])[::-1]
    tables = upserts.RatingTables(spark, root)
    tables.apply(newer, 0)
    tables.apply(older, 1)
    tables.apply(newer, 2)  # delivered again
    want = ratings.ingest_rating_submissions(spark, sf001)
    assert spark_rows(upserts.read_annotations(spark, root, t.annotations)) == spark_rows(want)


def test_progress_counts_any_boundaries(spark, sf001):
    t = Tables(spark, sf001)
    subs = t.rating_submissions.dropDuplicates(["submission_id"])
    results = []
    for cuts in ([0.5], [0.1, 0.7, 0.8]):
        root = tempfile.mkdtemp(prefix="progress-")
        for i, part in enumerate(batches(subs, "submission_id", cuts)):
            progress.counts_table(spark, root, fold_every=2).add(progress.count_saves(part), i)
            progress.counts_table(spark, root, fold_every=2).add(progress.count_saves(part), i)
        results.append(spark_rows(progress.read_counts(spark, root)))
    assert results[0] == results[1]
    one = tempfile.mkdtemp(prefix="progress-one-")
    progress.counts_table(spark, one).add(progress.count_saves(subs), 0)
    assert results[0] == spark_rows(progress.read_counts(spark, one))
    assert all(r[2] >= r[3] for r in results[0])


def test_small_batch_leaves_written_files_alone(spark, sf001):
    saves = Tables(spark, sf001).rating_submissions
    root = tempfile.mkdtemp(prefix="upserts-small-")
    tables = upserts.RatingTables(spark, root)
    tables.apply(saves, 0)
    before = {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet") if p.is_file()}
    tables.apply(saves.where("submission_id = 1"), 1)
    after = {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet") if p.is_file()}
    assert before.items() <= after.items()
    assert sum(p.stat().st_size for p in after.keys() - before.keys()) < sum(p.stat().st_size for p in before) / 10
    assert len(tables.winners.paths()) == 2


def test_late_redeliveries_count_once(spark, tmp_path, monkeypatch):
    # Made-up batches of submission ids; the last ones repeat saves of all earlier ones.
    monkeypatch.setattr(progress, "RANGE_IDS", 10)
    batches_ = [[1, 2, 3, 3], [25, 11, 2], [1, 25, 26], []]
    for _ in range(2):  # a replay finds the same saves
        found = [sorted(r[0] for r in progress.first_deliveries(
            spark.createDataFrame([(i,) for i in ids], "submission_id long"), str(tmp_path), n).collect()) for n, ids in enumerate(batches_)]
        assert found == [[1, 2, 3], [11, 25], [26], []]
