"""Review without a connection: one CSV file of open items per teacher and dataset, and the ratings filled in there."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rubrica.functions.ids import id_order, strip_ws
from rubrica.operators import annotations as an
from rubrica.operators import workload as wl
from rubrica.operators.joins import broadcast_if_small
from rubrica.operators.sequence import number_rows
from rubrica.plans import review, store, texts
from rubrica.plans.ratings import upsert_snapshot
from rubrica.schemas import RATINGS, RUBRIC
from rubrica.session import new_output_dir, written_once
from rubrica.sources.csv_items import files_by_header, read_csv, text_schema
from rubrica.sources.tables import Tables

COMMENT = "comment"
FILE = "file"


def review_queue(assignments: DataFrame, annotations: DataFrame, catalog: DataFrame, shown: DataFrame) -> DataFrame:
    """Every assigned teacher's open items in id order with their display texts (``shown``, see ``texts.review_rows``).

    A queue holds one dataset's sample at most, so each is numbered in a window of its own.
    """
    place = Window.partitionBy(*wl.PAIR).orderBy(*id_order("item_id"))
    pending = wl.pending_items(assignments, annotations, catalog).withColumn("position", F.row_number().over(place))
    return pending.join(broadcast_if_small(shown), ["dataset_name", "item_id"]).select(
        *wl.PAIR, "item_id", "position", "SPK", "SAL", "feedback_type", F.col("problem_display").alias("problem"),
        F.col("answer_display").alias("correct_answer"), "student_answer", F.col("feedback_display").alias("feedback"))


def file_name(teacher: str, dataset: str) -> Column:
    """A readable name that no other teacher and dataset has, even where case or marks in file names don't count."""
    readable = F.regexp_replace(F.lower(F.concat_ws(" ", teacher, dataset)), "[^a-z0-9]+", "-")
    digest = F.sha2(F.to_json(F.array(teacher, dataset)), 256)
    return F.concat_ws("-", F.substring(readable, 1, 60), F.substring(digest, 1, 16))


def write_review_files(queue: DataFrame, folder: str) -> None:
    """Write each teacher's and dataset's rows, in order of ``position``, as one CSV file with a header.

    Files stand in ``folder``/file=<name>/. All cells are quoted, so that spreadsheets and
    CSV readers give back line breaks, quotes and outer blanks.
    """
    (queue.withColumn(FILE, file_name(*wl.PAIR)).repartition(FILE).sortWithinPartitions(FILE, "position")
     .write.mode("errorifexists").partitionBy(FILE).option("header", "true").option("quoteAll", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(folder))


def review_queue_export(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The items each assigned teacher still has to rate, written to ``folder`` (a fresh one by default) as one
    CSV file per teacher and dataset."""
    t = Tables(spark, base)
    catalog = review.catalog(spark, base)
    shown = store.materialize(spark, "review_rows", (base,), lambda: texts.review_rows(catalog))
    queue = written_once(review_queue(t.assignments, t.annotations, catalog, shown), "review_queue")
    write_review_files(queue, folder or new_output_dir(spark, "review_files"))
    return queue


def read_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all review files: who rates which item, the rating cells, the comment and when the file was saved."""
    wanted = [*wl.PAIR, "item_id", *RATINGS, COMMENT]
    parts = []
    for columns, files in files_by_header(spark, os.path.join(folder, f"{FILE}=*", "*.csv")):
        lines = read_csv(spark, files, text_schema(columns), place=True)
        cells = [F.col(f"`{c}`") if c in columns else F.lit(None).cast("string").alias(c) for c in wanted]
        parts.append(lines.select(*cells, F.col("_saved").alias("timestamp")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def rated_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with their ratings as numbers, a ``status`` and the ``reasons`` for rejecting them.

    A rating is the option whose label its cell holds, whatever the case and the blanks
    around it. A line is 'open' if nothing is filled in, 'rejected' if a rating can't be
    read, the name is blank or the id is no whole number of 64 bits, else 'saved'.
    """
    ratings, unreadable, filled = {}, [], []
    for name in RATINGS:
        low, _, _, labels = RUBRIC[name]
        cell = F.upper(strip_ws(name))
        value = F.coalesce(*[F.when(cell == label.upper(), F.lit(low + i)) for i, label in enumerate(labels)])
        ratings[name] = value
        unreadable.append(F.when((cell != "") & value.isNull(), F.lit(name)))
        filled.append(F.coalesce(cell, F.lit("")) != "")
    comment = F.nullif(strip_ws(COMMENT), F.lit(""))
    filled.append(comment.isNotNull())
    integer = F.col("item_id").rlike("^-?[0-9]+$") & F.col("item_id").try_cast("long").isNotNull()
    reasons = F.array_compact(F.array(*unreadable, F.when(F.coalesce(strip_ws("teacher_name"), F.lit("")) == "", F.lit("teacher_name")),
                                      F.when(~F.coalesce(integer, F.lit(False)), F.lit("item_id"))))
    rows = lines.withColumns({"_filled": F.array_contains(F.array(*filled), True), "reasons": reasons, "teacher_comments": comment})
    status = F.when(~F.col("_filled"), "open").when(F.size("reasons") > 0, "rejected").otherwise("saved")
    return rows.select(*wl.PAIR, "item_id", status.alias("status"), *[v.cast("int").alias(n) for n, v in ratings.items()],
                       "teacher_comments", "reasons", "timestamp")


def import_review_files(spark: SparkSession, folder: str, items: DataFrame, snapshot: DataFrame, target: str) -> DataFrame:
    """Merge the ratings filled in under ``folder`` into ``snapshot``; returns one row per line of the files.

    Writes the lines with their status, the rejected ones with their reasons and the new
    snapshot below ``target``. A save counts as made when its file was saved, so a second
    import of the same files changes nothing. ``items`` gives the texts that were rated.
    """
    checked = rated_lines(read_review_files(spark, folder))
    checked.write.mode("errorifexists").parquet(os.path.join(target, "lines"))
    checked = spark.read.schema(checked.schema).parquet(os.path.join(target, "lines"))
    checked.where("status = 'rejected'").write.mode("errorifexists").parquet(os.path.join(target, "rejected"))
    saves = checked.where("status = 'saved'").withColumns({"row_index": F.col("item_id").cast("long"), "teacher_name": strip_ws("teacher_name")})
    saves = number_rows(saves, [F.col(c) for c in (*an.KEY, "timestamp")], out="submission_id")
    rated = wl.first_items(items, saves)
    stored = {"problem": "Soal", "student_answer": "Jawaban_Salah", "correct_answer": "Jawaban", "generated_feedback": "Generated_Feedback"}
    saves = saves.join(rated.select("dataset_name", "item_id", *stored.values()), ["dataset_name", "item_id"], "left")
    texts_of_items = {n: F.coalesce(c, F.lit("nan")) for n, c in stored.items()}
    upsert_snapshot(snapshot, saves.withColumns(texts_of_items), os.path.join(target, "annotations"))
    return checked.drop("reasons", "timestamp")
