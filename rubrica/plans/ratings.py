"""Jobs over rating saves and the annotations table.

Jobs that must leave files behind (snapshots, quarantine, exports, history)
write them into fresh folders under the session's work folder and return what
they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rubrica.functions.ids import id_order, strip_ws
from rubrica.operators import annotations as an
from rubrica.operators import identities, relink
from rubrica.operators import workload as wl
from rubrica.operators.sequence import number_rows
from rubrica.plans import review
from rubrica.schemas import ANNOTATION_COLUMNS, RATINGS, TABLES
from rubrica.session import new_output_dir, work_dir, written_once
from rubrica.sources.csv_items import write_csv
from rubrica.sources.tables import Tables
from rubrica.sources.versioned import VersionedTable

ANNOTATIONS_SCHEMA = TABLES["annotations"]


# ---- reusable job bodies (paths in, tables out) ---------------------------------------------

def split_saves(subs: DataFrame, path: str) -> DataFrame:
    """Validate saves once and write them to ``path``, accepted and rejected ones (with reasons) in folders apart."""
    checked = an.validate(subs)
    checked.write.mode("errorifexists").partitionBy("accepted").parquet(path)
    return subs.sparkSession.read.schema(checked.schema).parquet(path)


def ingest_batch(spark: SparkSession, subs: DataFrame, snapshot: DataFrame, table_root: str,
                 version: int) -> DataFrame:
    """Validate a batch, quarantine rejected saves with their reasons, and commit the
    merged snapshot as a new version of the table under ``table_root``.

    The input snapshot is only read. A version that already committed is not
    written again, so rerunning the same batch yields the same snapshot.
    """
    table = VersionedTable(spark, os.path.join(table_root, "annotations"))
    quarantine = VersionedTable(spark, os.path.join(table_root, "quarantine"))
    if not table.has(version):
        checked = split_saves(subs, os.path.join(table_root, "checked", uuid.uuid4().hex))
        if not quarantine.has(version):
            quarantine.write(checked.where(~F.col("accepted")).drop("accepted"), version)
        merged = an.upsert(snapshot, checked.where(F.col("accepted")).drop("violations", "accepted"))
        table.write(an.with_partition(merged), version, partition_by=[an.PARTITION])
    _, path = table.latest(before=version + 1)
    return table.read(path, ANNOTATIONS_SCHEMA)


def upsert_snapshot(snapshot: DataFrame, batch: DataFrame, out_path: str) -> DataFrame:
    """Write snapshot + batch (insert or replace on K) to ``out_path``, a new folder."""
    an.with_partition(an.upsert(snapshot, batch)).write.mode("errorifexists").partitionBy(an.PARTITION).parquet(out_path)
    spark = snapshot.sparkSession
    return spark.read.schema(ANNOTATIONS_SCHEMA).parquet(out_path).select(*ANNOTATION_COLUMNS)


HISTORY_SCHEMA = ("submission_id long, teacher_name string, dataset_name string, row_index long, "
                  + ", ".join(f"{r} int" for r in RATINGS) + ", timestamp timestamp")


def append_history(spark: SparkSession, accepted: DataFrame, history_root: str, version: int) -> DataFrame:
    """Append accepted saves not yet in the history table as new files (old files are
    never rewritten) and return every version with its number and successor."""
    table = VersionedTable(spark, history_root)
    facts = accepted.select("submission_id", *an.KEY, *RATINGS, "timestamp")
    paths = table.committed_paths()
    if not table.has(version):
        if paths:
            facts = facts.join(spark.read.schema(HISTORY_SCHEMA).parquet(*paths), "submission_id", "left_anti")
        table.write(facts, version)
        paths = table.committed_paths()
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(*paths)
    return an.history(stored)


def export_csv(ranked: DataFrame, path: str) -> None:
    """Write an export as CSV that a spreadsheet reads back unchanged; part files follow the rank order."""
    write_csv(ranked.orderBy("rank"), path)


# ---- registered jobs ----------------------------------------------------------------------

def dedupe_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Rating saves with redelivered copies dropped: one row per submission_id, nothing else changed."""
    return an.dedupe_submissions(Tables(spark, base).rating_submissions)


def validate_annotations(spark: SparkSession, base: str) -> DataFrame:
    """Every save (once) with its constraint violations; accepted and rejected saves are written to separate
    folders."""
    checked = split_saves(Tables(spark, base).rating_submissions, new_output_dir(spark, "validated_saves"))
    return checked.select("submission_id", "accepted", "violations")


def ingest_rating_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Validate the saves, quarantine rejected ones and commit the merged annotations snapshot as a new version."""
    t = Tables(spark, base)
    return ingest_batch(spark, t.rating_submissions, t.annotations, new_output_dir(spark, "ingest"), version=1)


def upsert_annotations(spark: SparkSession, base: str) -> DataFrame:
    """Insert or replace every save (name stripped, row given) into the annotations snapshot, written as a new
    snapshot."""
    t = Tables(spark, base)
    batch = (an.dedupe_submissions(t.rating_submissions)
             .withColumn("teacher_name", strip_ws("teacher_name"))
             .where(F.col("row_index").isNotNull()))
    return upsert_snapshot(t.annotations, batch, new_output_dir(spark, "upsert"))


def annotation_history(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted save as a numbered version of its key with its successor, kept in an append-only history
    table."""
    accepted = an.accepted_saves(Tables(spark, base).rating_submissions)
    return append_history(spark, accepted, new_output_dir(spark, "history"), version=1)


def build_annotation_records(spark: SparkSession, base: str) -> DataFrame:
    """Saves joined to the item they rate: key, the item's current texts, ratings, cleaned name and comment, save
    time."""
    saves = an.clean_submissions(an.dedupe_submissions(Tables(spark, base).rating_submissions))
    wanted = saves.select("dataset_name", F.col("row_index").cast("string").alias("item_id"))
    return an.build_records(saves, wl.first_items(review.items(spark, base), wanted))


def rejected_submission_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset and violation: rejected saves and their share of all saves."""
    checked = an.validate(Tables(spark, base).rating_submissions)
    totals = checked.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("_all"))
    counts = (checked.where(~F.col("accepted")).select("dataset_name", "submission_id",
                                                        F.explode("violations").alias("violation"))
              .groupBy("dataset_name", "violation").agg(F.count_distinct("submission_id").alias("saves")))
    return (counts.join(totals, counts["dataset_name"].eqNullSafe(totals["dataset_name"]))
            .select(counts["dataset_name"], "violation", "saves", (F.col("saves") / F.col("_all")).alias("share")))


def stale_annotation_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Annotations whose stored item texts differ from the item as it now stands, with the differing columns."""
    ann = Tables(spark, base).annotations
    wanted = ann.select("dataset_name", F.col("row_index").cast("string").alias("item_id"))
    return an.stale_snapshots(ann, wl.first_items(review.items(spark, base), wanted))


def label_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Six rows per annotation: each rating coerced to an allowed option (lowest when missing) with its label."""
    return an.label_ratings(Tables(spark, base).annotations)


def busiest_teacher(annotations: DataFrame) -> str | None:
    """The teacher with the most annotations (ties by name): one small aggregate row."""
    row = (annotations.groupBy("teacher_name").count()
           .orderBy(F.col("count").desc(), F.col("teacher_name")).select("teacher_name").first())
    return row.teacher_name if row else None


def export_annotations(spark: SparkSession, base: str, teacher_name: str | None = None) -> DataFrame:
    """One teacher's annotations newest first, written as CSV with a header."""
    ann = Tables(spark, base).annotations
    name = teacher_name if teacher_name is not None else busiest_teacher(ann)
    mine = ann.where(F.col("teacher_name") == F.lit(name))
    ranked = number_rows(mine, [F.col("timestamp").desc(), F.col("dataset_name").asc(), F.col("row_index").asc()],
                         out="rank")
    export_csv(ranked.select("rank", *ANNOTATION_COLUMNS), new_output_dir(spark, "export"))
    return ranked.select("rank", *ANNOTATION_COLUMNS)


BULK_RATINGS = {"relevancy": 3, "accuracy": 1, "motivation": 2, "demotivation": 1, "guidance": 2, "tone_style": 3}
BULK_SAVE_TIME = dt.datetime(2025, 12, 31, 0, 0, 0, tzinfo=dt.timezone.utc)


def bulk_targets(assignments: DataFrame, annotations: DataFrame, catalog: DataFrame, teacher: str, dataset: str,
                 current_item: str, ratings: dict, comment: str | None, save_time) -> DataFrame:
    """Rows for the current item plus every pending item of (teacher, dataset), each
    once, with the rating vector; ``saved`` is false for ids that are not integers."""
    spark = catalog.sparkSession
    pending = wl.pending_items(assignments.where((F.col("teacher_name") == teacher)
                                                 & (F.col("dataset_name") == dataset)), annotations, catalog)
    current = spark.createDataFrame([(teacher, dataset, current_item)], "teacher_name string, dataset_name string, "
                                                                        "item_id string")
    targets = pending.unionByName(current).distinct()
    texts = (catalog.where(F.col("dataset_name") == dataset).groupBy("dataset_name", "item_id")
             .agg(F.min(F.struct("source_row", "Soal", "Jawaban_Salah", "Jawaban", "Generated_Feedback")).alias("f")))
    saved = F.col("item_id").rlike("^-?[0-9]+$")
    rows = targets.join(texts, ["dataset_name", "item_id"], "left")
    return rows.select(
        "teacher_name", "dataset_name", "item_id",
        F.when(saved, F.col("item_id").try_cast("long")).alias("row_index"),
        F.coalesce(saved & F.col("item_id").try_cast("long").isNotNull(), F.lit(False)).alias("saved"),
        *[F.coalesce(F.col(f"f.{src}"), F.lit("nan")).alias(dst) for src, dst in
          [("Soal", "problem"), ("Jawaban_Salah", "student_answer"), ("Jawaban", "correct_answer"),
           ("Generated_Feedback", "generated_feedback")]],
        *[F.lit(v).cast("int").alias(k) for k, v in ratings.items()],
        F.lit(comment).cast("string").alias("teacher_comments"),
        F.lit(save_time).cast("timestamp").alias("timestamp"))


def apply_bulk(spark: SparkSession, targets: DataFrame, snapshot: DataFrame, table_root: str) -> DataFrame:
    """Validate and upsert the saved targets as one batch; unsaved ones are only reported."""
    # One teacher's open items of one sample; numbered from 1, as new ids count on from the largest one.
    batch = (targets.where(F.col("saved")).drop("item_id", "saved")
             .withColumn("submission_id", F.row_number().over(Window.orderBy("row_index")).cast("long")))
    return ingest_batch(spark, batch, snapshot, table_root, version=1)


def default_bulk_target(assignments: DataFrame, catalog: DataFrame) -> tuple[str, str, str] | None:
    """First assigned pair (by name) whose dataset has sample items, and its first item in id order."""
    pairs = wl.assignment_pairs(assignments).join(wl.sample_ids(catalog), "dataset_name")
    first_pair = pairs.select(*wl.PAIR).orderBy(*wl.PAIR).first()
    if first_pair is None:
        return None
    item = (wl.sample_ids(catalog).where(F.col("dataset_name") == first_pair.dataset_name)
            .orderBy(*id_order("item_id")).first())
    return first_pair.teacher_name, first_pair.dataset_name, item.item_id


def bulk_annotate(spark: SparkSession, base: str) -> DataFrame:
    """Rate a teacher's current item and all of that teacher's pending items of a dataset at once, upserted as
    one batch."""
    work_dir(spark)
    t = Tables(spark, base)
    cat = review.catalog(spark, base)
    target = default_bulk_target(t.assignments, cat)
    if target is None:
        return bulk_targets(t.assignments.limit(0), t.annotations, cat, "", "", "", BULK_RATINGS, None,
                            BULK_SAVE_TIME)
    teacher, dataset, item = target
    rows = bulk_targets(t.assignments, t.annotations, cat, teacher, dataset, item, BULK_RATINGS, None,
                        BULK_SAVE_TIME)
    rows = rows.checkpoint(eager=True)
    apply_bulk(spark, rows, t.annotations, new_output_dir(spark, "bulk"))
    return rows


def merge_teacher_identities(spark: SparkSession, base: str) -> DataFrame:
    """The annotations after all saves, with the ratings that one teacher saved under several spellings united.

    The spellings and the merged annotations are written as tables of their own; the
    snapshot they come from stays as it is.
    """
    snapshot = ingest_rating_submissions(spark, base)
    united = written_once(identities.spellings(snapshot), "teacher_spellings")
    return written_once(identities.merge_identities(snapshot, united), "merged_annotations")


def release_rating_dataset(spark: SparkSession, base: str, secret: bytes | None = None) -> DataFrame:
    """The ratings for publication, with teachers under pseudonyms and their names masked in comments.

    Pass a ``secret`` of your own to give teachers the same pseudonyms in every release;
    without one a new secret is drawn and forgotten.
    """
    t = Tables(spark, base)
    return written_once(identities.release(t.annotations, t.dataset_catalog, secret or secrets.token_bytes(32)), "rating_release")


def relink_annotations(spark: SparkSession, base: str) -> DataFrame:
    """Saved ratings reattached to the items that hold their texts now, after exports or logs were renumbered.

    Those found are written under their new numbers as a new snapshot, all others to a
    table of their own; the input snapshot is only read.
    """
    t = Tables(spark, base)
    found = written_once(relink.relink(t.annotations, review.items(spark, base)), "relinked")
    linked = found.where(F.col("new_row_index").isNotNull()).withColumn("row_index", F.col("new_row_index")).select(*ANNOTATION_COLUMNS)
    an.with_partition(linked).write.partitionBy(an.PARTITION).parquet(new_output_dir(spark, "relinked_annotations"))
    found.where(F.col("new_row_index").isNull()).drop("new_row_index").write.parquet(new_output_dir(spark, "unlinked_annotations"))
    return found.select("id", *an.KEY, "status", "new_row_index")
