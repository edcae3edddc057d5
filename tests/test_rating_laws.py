"""Rating jobs: idempotent upserts and ingests, append-only history, bulk rating."""

import os
import tempfile

from pyspark.sql import functions as F

from rubrica.functions.ids import strip_ws
from rubrica.operators import annotations as an
from rubrica.operators import workload as wl
from rubrica.plans import ratings, review
from rubrica.sources.tables import Tables
from rubrica.sources.versioned import VersionedTable
from tests.oracle import spark_rows


def _batch(spark, base):
    subs = Tables(spark, base).rating_submissions
    return (an.dedupe_submissions(subs).withColumn("teacher_name", strip_ws("teacher_name"))
            .where(F.col("row_index").isNotNull()))


def test_upsert_twice_equals_once(spark, sf001):
    t = Tables(spark, sf001)
    batch = _batch(spark, sf001)
    once = an.upsert(t.annotations, batch)
    twice = an.upsert(once, batch)
    assert spark_rows(twice) == spark_rows(once)
    keys = once.select(*an.KEY)
    assert keys.count() == keys.distinct().count()


def test_upsert_keeps_id_and_created_at_of_existing_keys(spark, sf001):
    t = Tables(spark, sf001)
    merged = an.upsert(t.annotations, _batch(spark, sf001)).alias("m")
    old = t.annotations.alias("o")
    joined = merged.join(old, an.KEY)
    assert joined.where((F.col("m.id") != F.col("o.id")) | (F.col("m.created_at") != F.col("o.created_at"))).count() == 0


def test_ingest_rerun_and_replay_give_same_snapshot(spark, sf001):
    t = Tables(spark, sf001)
    root = tempfile.mkdtemp(prefix="ingest-")
    first = ratings.ingest_batch(spark, t.rating_submissions, t.annotations, root, version=1)
    rerun = ratings.ingest_batch(spark, t.rating_submissions, t.annotations, root, version=1)
    assert spark_rows(first) == spark_rows(rerun)
    assert VersionedTable(spark, os.path.join(root, "annotations")).commits().count() == 1
    replay = ratings.ingest_batch(spark, t.rating_submissions, first, root, version=2)
    assert spark_rows(replay) == spark_rows(first)
    quarantine = spark.read.parquet(*VersionedTable(spark, os.path.join(root, "quarantine")).committed_paths())
    assert quarantine.where(F.size("violations") == 0).count() == 0


def test_history_appends_without_rewriting(spark, sf001):
    accepted = an.accepted_saves(Tables(spark, sf001).rating_submissions)
    cut = accepted.approxQuantile("submission_id", [0.5], 0.0)[0]
    root = tempfile.mkdtemp(prefix="history-")
    ratings.append_history(spark, accepted.where(F.col("submission_id") <= cut), root, version=1)
    first_files = sorted(os.listdir(VersionedTable(spark, root).committed_paths()[0]))
    both = ratings.append_history(spark, accepted, root, version=2)
    assert sorted(os.listdir(VersionedTable(spark, root).committed_paths()[0])) == first_files
    whole = ratings.append_history(spark, accepted, tempfile.mkdtemp(prefix="history-all-"), version=1)
    assert spark_rows(both) == spark_rows(whole)
    current = whole.where("is_current").groupBy(*an.KEY).count()
    assert current.where(F.col("count") != 1).count() == 0


def test_bulk_rating_leaves_only_unsaved_ids_pending(spark, sf001):
    t = Tables(spark, sf001)
    cat = review.catalog(spark, sf001)
    teacher, dataset, item = ratings.default_bulk_target(t.assignments, cat)
    rows = ratings.bulk_targets(t.assignments, t.annotations, cat, teacher, dataset, item, ratings.BULK_RATINGS,
                                None, ratings.BULK_SAVE_TIME)
    rows = rows.checkpoint(eager=True)
    after = ratings.apply_bulk(spark, rows, t.annotations, tempfile.mkdtemp(prefix="bulk-"))
    pending = wl.pending_items(t.assignments.where((F.col("teacher_name") == teacher)
                                                   & (F.col("dataset_name") == dataset)), after, cat)
    unsaved = {r.item_id for r in rows.where(~F.col("saved")).collect()}
    assert {r.item_id for r in pending.collect()} == unsaved
    assert rows.count() == rows.select("item_id").distinct().count()
