"""One item table from several named exports whose headers differ."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rubrica.functions.ids import canonical_id
from rubrica.operators.items import FIELD_ALIASES, resolve_type_column
from rubrica.operators.joins import broadcast_if_small
from rubrica.operators.sequence import number_rows
from rubrica.schemas import ITEM_COLUMNS, LOG_DATASET
from rubrica.session import written_once
from rubrica.sources.csv_items import NULL_TOKENS, files_by_header, read_csv, text_schema

# Canonical item column -> field whose aliases supply it.
ALIASED = {"Soal": "problem", "Jawaban": "correct_answer", "Jawaban_Salah": "student_answer",
           "Generated_Feedback": "generated_feedback"}

CATALOG_COLUMNS = ["dataset_name", "source_row", *ITEM_COLUMNS]


def canonical_columns(columns: list[str]) -> dict[str, str | None]:
    """For one export's headers: canonical item column -> header that supplies it (or None).

    Column choice depends only on which headers exist (decided at plan time), so
    a null in the chosen column stays null instead of falling through.
    """
    present = set(columns)
    chosen: dict[str, str | None] = {}
    for name in ITEM_COLUMNS:
        if name in ALIASED:
            chosen[name] = next((a for a in FIELD_ALIASES[ALIASED[name]] if a in present), None)
        elif name == "Final_Feedback_Type":
            chosen[name] = resolve_type_column(columns)
        else:
            chosen[name] = name if name in present else None
    return chosen


def conform_export(name: str, df: DataFrame, order: str = "row_id") -> DataFrame:
    """One export as (dataset_name, source_row, nine canonical item columns).

    In an export without an id column, rows are known by their position, from 0.
    """
    if "No" not in df.columns:
        df = number_rows(df, [F.col(order).asc()], out="No").withColumn("No", F.col("No") - 1)
    chosen = canonical_columns(df.columns)
    cols = [F.lit(name).alias("dataset_name"), F.col(order).cast("long").alias("source_row")]
    for canon, header in chosen.items():
        cols.append((F.col(header).cast("string") if header else F.lit(None).cast("string")).alias(canon))
    return df.select(*cols)


def load_catalog(exports: list[tuple[str, DataFrame]], log_items: DataFrame | None = None,
                 order: str = "row_id") -> DataFrame:
    """Union of named exports (columns resolved per export) plus the Student Raw items."""
    parts = [conform_export(name, df, order) for name, df in exports]
    if log_items is not None:
        parts.append(log_items.select(F.lit(LOG_DATASET).alias("dataset_name"),
                                      F.col("item_number").alias("source_row"), *ITEM_COLUMNS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_exports(spark: SparkSession, catalog: DataFrame, folder: str) -> DataFrame:
    """Items of every export that ``catalog`` (dataset_name, source_file, from_logs) names, read from ``folder``.

    An export is a CSV file or a folder of part files in order; it is only read.
    ``source_row`` is the 0-based place of a record in it and stands in for the id where
    there is no id column. ``typed`` tells whether there is a feedback-type column.
    Columns are found by their headers; missing ones are null. An export from logs has
    'N/A' for a missing SPK or SAL. The catalog holds one row per export, so it is
    walked through here; records never are.
    """
    parts = []
    for export in catalog.select("dataset_name", "source_file", "from_logs").distinct().collect():
        for columns, files in files_by_header(spark, os.path.join(folder, export["source_file"])):
            chosen = canonical_columns(columns)
            cells = {name: F.col(f"`{header}`") if header else F.lit(None).cast("string") for name, header in chosen.items()}
            if export["from_logs"]:
                cells |= {name: F.coalesce(cells[name], F.lit("N/A")) for name in ("SPK", "SAL")}
            rows = read_csv(spark, files, text_schema(columns), NULL_TOKENS, place=True)
            parts.append(rows.select(
                F.lit(export["dataset_name"]).alias("dataset_name"), "_file", "_place",
                F.lit(chosen["No"] is not None).alias("_has_ids"), F.lit(chosen["Final_Feedback_Type"] is not None).alias("typed"),
                *[c.alias(name) for name, c in cells.items()]))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    out = written_once(out, "export_records")

    earlier = Window.partitionBy("dataset_name").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = (out.groupBy("dataset_name", "_file").agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows"))
    out = out.join(broadcast_if_small(starts), ["dataset_name", "_file"])
    out = out.withColumn("source_row", F.col("_before") + F.col("_place") - F.col("_first"))
    item_id = F.when(F.col("_has_ids"), canonical_id("No")).otherwise(F.col("source_row").cast("string"))
    return out.select("dataset_name", "source_row", item_id.alias("item_id"), *ITEM_COLUMNS, "typed")
