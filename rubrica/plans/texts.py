"""Text jobs: repair and display forms of the item texts, and the review table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubrica.functions import markup, text
from rubrica.operators import items as it
from rubrica.operators import workload as wl
from rubrica.operators.joins import broadcast_if_small
from rubrica.operators.partitioning import spread
from rubrica.plans import review, store
from rubrica.sources.tables import Tables


def _cells(*pairs) -> Column:
    return F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("text")) for name in pairs])


def text_corpus(spark: SparkSession, base: str) -> DataFrame:
    """All item texts of the model exports and the tutoring logs in long form:
    (table_name, row_key, column_name, text)."""
    t = Tables(spark, base)
    fi = t.feedback_items.select(F.lit("feedback_items").alias("table_name"), F.col("row_id").alias("row_key"),
                                 _cells("Soal", "Jawaban", "Jawaban_Salah", "Generated_Feedback", "dict_generated_feedback").alias("cells"))
    logs = t.student_logs.select(F.lit("student_logs").alias("table_name"), F.col("log_id").alias("row_key"),
                                 _cells("question", "student_answer", "feedback_given").alias("cells"))
    return spread(fi.unionByName(logs)).select("table_name", "row_key", F.inline("cells"))


def _corpus_job(spark: SparkSession, base: str, transform) -> DataFrame:
    corpus = text_corpus(spark, base)
    return corpus.withColumn("result", transform(F.col("text")))


def strip_markup(spark: SparkSession, base: str) -> DataFrame:
    """Problem and feedback texts with HTML entities, tags and rendered KaTeX turned into prose and TeX."""
    return _corpus_job(spark, base, text.strip_markup)


def repair_escapes(spark: SparkSession, base: str) -> DataFrame:
    """Export feedback with damaged backslashes, escaped newlines and clipped command names repaired."""
    fi = spread(Tables(spark, base).feedback_items)
    return fi.select("row_id", text.repair_escapes("Generated_Feedback").alias("fixed_text"))


def defragment_lines(spark: SparkSession, base: str) -> DataFrame:
    """Texts with escapes repaired, one-character lines rejoined, repeated lines dropped, single breaks
    flattened."""
    return _corpus_job(spark, base, lambda c: text.defragment_lines(text.repair_escapes(c)))


def canonicalize_math(spark: SparkSession, base: str) -> DataFrame:
    """Texts with fractions, mixed numbers and operators rewritten as LaTeX commands."""
    return _corpus_job(spark, base, text.canonicalize_math)


def normalize_text(spark: SparkSession, base: str) -> DataFrame:
    """The whole repair (markup, escapes, lines, maths) of all problem and feedback texts; null gives ''."""
    return _corpus_job(spark, base, text.normalize_text)


def format_math_latex(spark: SparkSession, base: str) -> DataFrame:
    """Repaired texts in LaTeX display form: bare commands wrapped in $...$."""
    corpus = text_corpus(spark, base).withColumn("_clean", text.normalize_text("text"))
    return corpus.withColumn("result", text.format_math_latex("_clean")).drop("_clean")


def format_math_plain(spark: SparkSession, base: str) -> DataFrame:
    """Repaired texts in plain display form: Unicode operators and inline fractions."""
    corpus = text_corpus(spark, base).withColumn("_clean", text.normalize_text("text"))
    return corpus.withColumn("result", text.format_math_plain("_clean")).drop("_clean")


def detect_math(spark: SparkSession, base: str) -> DataFrame:
    """Whether each export feedback text is shown as LaTeX or as plain text."""
    fi = Tables(spark, base).feedback_items
    return fi.select("row_id", text.detect_math("Generated_Feedback").alias("math_mode"))


def extract_feedback(spark: SparkSession, base: str) -> DataFrame:
    """The feedback text of each export row from its dict-literal cell, or the plain column as fallback."""
    fi = Tables(spark, base).feedback_items
    out = markup.extract_feedback(F.col("dict_generated_feedback"), F.col("Generated_Feedback"))
    return fi.select("row_id", out.alias("r")).select("row_id", "r.feedback", "r.source")


CLEANED = [("Soal", "Soal_clean"), ("Jawaban", "Jawaban_clean"), ("Generated_Feedback", "Generated_Feedback_clean")]


def clean_items(items: DataFrame) -> DataFrame:
    """Items with repaired problem, answer and feedback texts beside the raw ones."""
    out = items
    for src, dst in CLEANED:
        out = out.withColumn(dst, text.normalize_text(src))
    return out


def clean_item_texts(spark: SparkSession, base: str) -> DataFrame:
    """Repair every item's texts and write them, raw and clean side by side, as a table
    partitioned by dataset_name."""
    items = spread(review.items(spark, base).select("dataset_name", "source_row", "item_id", "Soal", "Jawaban",
                                                    "Generated_Feedback"))
    return store.materialize(spark, "clean_item_texts", (base,), lambda: clean_items(items),
                             partition_by=["dataset_name"])


def review_rows(catalog: DataFrame) -> DataFrame:
    """One display row per sample id (its first row): profile, type and display texts."""
    first = wl.first_items(catalog)
    fields = it.field_alias_columns(first.columns)
    feedback = markup.extract_feedback(F.col("dict_generated_feedback"), F.col("Generated_Feedback"))
    rows = first.select(
        "dataset_name", "item_id", "No", "SPK", "SAL",
        it.feedback_type_expr(first.columns).alias("feedback_type"),
        text.normalize_text(fields["problem"]).alias("_problem"),
        text.normalize_text(fields["correct_answer"]).alias("_answer"),
        fields["student_answer"].alias("student_answer"),
        text.normalize_text(F.coalesce(feedback["feedback"], F.lit(""))).alias("_feedback"))
    rows = rows.withColumn("math_mode", text.detect_math("_feedback"))
    rows = rows.withColumn("problem_display", text.format_math_latex("_problem"))
    rows = rows.withColumn("answer_display", text.format_math_latex("_answer"))
    rows = rows.withColumn("_feedback_latex", text.format_math_latex("_feedback"))
    rows = rows.withColumn("feedback_display", F.when(F.col("math_mode") == "latex", F.col("_feedback_latex"))
                           .otherwise(text.format_math_plain("_feedback")))
    return rows.drop("_problem", "_answer", "_feedback", "_feedback_latex")


def review_table(spark: SparkSession, base: str) -> DataFrame:
    """One review-ready row per assigned teacher and sample item, with its status label.

    Texts are cleaned once per sample item (the sample is small) and the result is
    joined to the teachers' item status, so text work does not grow with teachers.
    """
    t = Tables(spark, base)
    cat = review.catalog(spark, base)
    rows = store.materialize(spark, "review_rows", (base,), lambda: review_rows(cat))
    status = wl.item_status(t.assignments, t.annotations, cat)
    status_text = F.when(F.col("done"), "Annotated").otherwise("Pending")
    return (status.join(broadcast_if_small(rows), ["dataset_name", "item_id"])
            .select("teacher_name", "dataset_name", "item_id", "No", "SPK", "SAL", "feedback_type",
                    "problem_display", "answer_display", "student_answer", "feedback_display", "math_mode",
                    status_text.alias("status"),
                    F.concat_ws(" | ", F.concat(F.lit("#"), F.col("item_id")), F.col("feedback_type"),
                                status_text).alias("label")))
