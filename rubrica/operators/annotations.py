"""Rating saves: cleaning, constraint checks, insert-or-replace, history and exports.

The key of a rating is K = (teacher_name, dataset_name, row_index). One teacher
or one key may hold a large share of the saves, so per-key work uses partially
aggregated ``max_by`` / ``min_by`` instead of gathering a key's rows, and
saves of very busy keys are numbered across tasks (``operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubrica.functions.ids import strip_ws
from rubrica.operators.joins import broadcast_if_small
from rubrica.operators.sequence import number_rows
from rubrica.schemas import ANNOTATION_COLUMNS, RATINGS, RUBRIC
from rubrica.session import written_once

KEY = ["teacher_name", "dataset_name", "row_index"]
TEXTS = ["problem", "student_answer", "correct_answer", "generated_feedback"]
PAYLOAD = [*TEXTS, *RATINGS, "teacher_comments", "timestamp"]
# Saves of one key above which they are numbered by more than one task.
BUSY_KEY_SAVES = 1_000_000
VIOLATION_ORDER = ["teacher_name", "dataset_name", "row_index", *RATINGS]


def clean_comment(c: Column) -> Column:
    """Null or '' gives null; anything else is stripped (all white space gives '')."""
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(strip_ws(c))


def dedupe_submissions(subs: DataFrame) -> DataFrame:
    """One row per submission_id; redelivered copies are identical, so any one is kept."""
    return subs.dropDuplicates(["submission_id"])


def clean_submissions(subs: DataFrame) -> DataFrame:
    """Stripped teacher_name and cleaned teacher_comments."""
    return (subs.withColumn("teacher_name", strip_ws("teacher_name"))
            .withColumn("teacher_comments", clean_comment(F.col("teacher_comments"))))


def violations_expr() -> Column:
    """Names of failed checks in fixed order; empty means the save is accepted.

    Expects a stripped teacher_name. A null rating is no violation (as in SQL CHECK).
    """
    checks = [
        F.when(F.coalesce(F.col("teacher_name"), F.lit("")) == "", F.lit("teacher_name")),
        F.when(F.col("dataset_name").isNull(), F.lit("dataset_name")),
        F.when(F.col("row_index").isNull(), F.lit("row_index")),
    ]
    for name in RATINGS:
        low, high, _, _ = RUBRIC[name]
        v = F.col(name)
        checks.append(F.when(v.isNotNull() & ((v < low) | (v > high)), F.lit(name)))
    return F.array_compact(F.array(*checks))


def validate(subs: DataFrame) -> DataFrame:
    """Deduplicated, cleaned saves with ``violations`` and ``accepted``."""
    checked = clean_submissions(dedupe_submissions(subs)).withColumn("violations", violations_expr())
    return checked.withColumn("accepted", F.size("violations") == 0)


def accepted_saves(subs: DataFrame) -> DataFrame:
    return validate(subs).where(F.col("accepted")).drop("violations", "accepted")


def batch_winners(batch: DataFrame) -> DataFrame:
    """Per key: the payload of the save with the largest submission_id, plus the
    timestamp and id of the key's first save (smallest submission_id)."""
    return batch.groupBy(*KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in PAYLOAD]), F.col("submission_id")).alias("_win"),
        F.max("submission_id").alias("_last_sub"),
        F.min_by(F.col("timestamp"), F.col("submission_id")).alias("_first_ts"),
        F.min("submission_id").alias("_first_sub"))


def merge_winners(winners: DataFrame) -> DataFrame:
    """One row per key from the ``batch_winners`` of several batches, in any order."""
    return winners.groupBy(*KEY).agg(
        F.max_by("_win", "_last_sub").alias("_win"), F.max("_last_sub").alias("_last_sub"),
        F.min_by("_first_ts", "_first_sub").alias("_first_ts"), F.min("_first_sub").alias("_first_sub"))


PARTITION = "dataset_part"


def with_partition(annotations: DataFrame) -> DataFrame:
    """``annotations`` with a column to partition files by. A partition column turns '' into null, so
    ``dataset_name`` itself stays in the files."""
    return annotations.withColumn(PARTITION, F.col("dataset_name"))


def upsert(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert or replace ``batch`` saves into ``snapshot`` on K.

    The key's last save (largest submission_id) replaces every column, nulls
    included, except ``id`` and ``created_at`` of an existing row. A new key gets
    created_at from its first save and id = (largest snapshot id) + (its first
    submission_id), which is unique and the same on every rerun, so applying a
    batch twice equals applying it once. Untouched rows pass through.
    """
    return replace_rows(snapshot, batch_winners(batch))


def replace_rows(snapshot: DataFrame, win: DataFrame) -> DataFrame:
    """``snapshot`` with the winning save of each key of ``win`` (see ``upsert``)."""
    base_id = snapshot.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    s, b = snapshot.alias("s"), win.alias("b")
    joined = s.join(b, KEY, "full")
    hit = F.col("b._last_sub").isNotNull()
    cols = []
    for c in ANNOTATION_COLUMNS:
        if c in KEY:
            cols.append(F.col(c))
        elif c == "id":
            cols.append(F.coalesce(F.col("s.id"), base_id + F.col("b._first_sub")).alias("id"))
        elif c == "created_at":
            cols.append(F.coalesce(F.col("s.created_at"), F.col("b._first_ts")).alias("created_at"))
        else:
            cols.append(F.when(hit, F.col(f"b._win.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*cols)


def build_records(saves: DataFrame, first_items: DataFrame) -> DataFrame:
    """Saves with non-null row_index joined to the item they rate (by dataset and
    id text); the item's current texts replace the client copies, null as 'nan'."""
    item_texts = first_items.select(
        "dataset_name", "item_id",
        *[F.coalesce(F.col(src), F.lit("nan")).alias(dst) for src, dst in
          [("Soal", "problem"), ("Jawaban_Salah", "student_answer"), ("Jawaban", "correct_answer"),
           ("Generated_Feedback", "generated_feedback")]])
    keyed = saves.where(F.col("row_index").isNotNull()).drop(*TEXTS) \
        .withColumn("item_id", F.col("row_index").cast("string"))
    return keyed.join(item_texts, ["dataset_name", "item_id"]).select(
        "submission_id", "teacher_name", "dataset_name", "row_index", *TEXTS, *RATINGS, "teacher_comments",
        "timestamp")


def history(accepted: DataFrame, busy: int = BUSY_KEY_SAVES) -> DataFrame:
    """Every accepted save as a numbered version of its key, with the next version's id.

    Keys with more than ``busy`` saves are numbered across tasks, all others in a window each.
    """
    per_key = Window.partitionBy(*KEY).orderBy("submission_id")

    def numbered_per_key(saves: DataFrame) -> DataFrame:
        return saves.withColumns({"version": F.row_number().over(per_key).cast("long"),
                                  "superseded_by": F.lead("submission_id").over(per_key)})

    busy_keys = written_once(accepted.groupBy(*KEY).count().where(F.col("count") > busy).select(*KEY), "busy_keys")
    if busy_keys.isEmpty():
        numbered = numbered_per_key(accepted)
    else:
        busy_keys = broadcast_if_small(busy_keys)
        split = number_rows(accepted.join(busy_keys, KEY, "left_semi"), [F.col("submission_id")], KEY, out="version")
        following = split.select(*KEY, (F.col("version") - 1).alias("version"), F.col("submission_id").alias("superseded_by"))
        numbered = numbered_per_key(accepted.join(busy_keys, KEY, "left_anti")).unionByName(
            split.join(following, [*KEY, "version"], "left"))
    return numbered.select(
        "submission_id", *KEY, F.col("version").cast("int"), F.col("superseded_by").isNull().alias("is_current"),
        "superseded_by", *RATINGS, "timestamp")


def label_ratings(annotations: DataFrame) -> DataFrame:
    """Six rows per annotation: the rating coerced to an allowed option (lowest
    option when missing or invalid) with its label."""
    parts = []
    for name in RATINGS:
        low, high, _, labels = RUBRIC[name]
        v = F.col(name)
        valid = v.isNotNull() & v.between(low, high)
        value = F.when(valid, v).otherwise(F.lit(low))
        label_map = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(low + i), F.lit(lab))])
        parts.append(F.struct(F.lit(name).alias("criterion"), value.cast("int").alias("value"),
                              F.element_at(label_map, value).alias("label"), (~valid).alias("was_missing")))
    return annotations.select("id", F.explode(F.array(*parts)).alias("r")).select("id", "r.*")


def unpivot_ratings(df: DataFrame, keep: list[str]) -> DataFrame:
    """Long form (keep..., criterion, value) of the six rating columns, nulls kept."""
    return df.unpivot(keep, RATINGS, "criterion", "value")


def stale_snapshots(annotations: DataFrame, first_items: DataFrame) -> DataFrame:
    """Annotations whose stored item texts differ from the item as it now stands."""
    items = first_items.select(
        "dataset_name", "item_id",
        *[F.coalesce(F.col(src), F.lit("nan")).alias(f"_item_{dst}") for src, dst in
          [("Soal", "problem"), ("Jawaban_Salah", "student_answer"), ("Jawaban", "correct_answer"),
           ("Generated_Feedback", "generated_feedback")]])
    joined = annotations.withColumn("item_id", F.col("row_index").cast("string")).join(
        items, ["dataset_name", "item_id"])
    changed = F.array_compact(F.array(*[F.when(~F.col(t).eqNullSafe(F.col(f"_item_{t}")), F.lit(t))
                                        for t in TEXTS]))
    return (joined.withColumn("changed", changed).where(F.size("changed") > 0)
            .select("id", "teacher_name", "dataset_name", "row_index", "changed"))
