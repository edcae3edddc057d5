"""Item exports as CSV: typed reading with the usual null tokens, and the editable copy.

Quoted fields may hold line breaks, so the reader uses ``multiLine``; such a
file cannot be split, so each file is read by one task. Convert exports to
Parquet once (``materialize_items`` and the review jobs do) and run everything
else on the Parquet copy.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from rubrica.operators.items import conform_schema
from rubrica.schemas import ITEM_COLUMNS
from rubrica.sources.versioned import VersionedTable

# Cell texts that mean "missing" in exported CSVs, as pandas' CSV reader treats them by default.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
               "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

EXPORT_SCHEMA = StructType([StructField("row_id", LongType()), StructField("dataset_name", StringType()),
                            *[StructField(c, StringType()) for c in ITEM_COLUMNS]])

# Read-side marker for a quoted empty field (""), so it stays '' while an unquoted empty field is null.
_EMPTY = "\u0000"

# Files may be edited by hand, so checksums that a local file system keeps beside them don't count.
EDITED_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "mode": "FAILFAST",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", **EDITED_FILES}


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType, null_tokens: list[str] | None = None,
             place: bool = False) -> DataFrame:
    """Read CSV with a header and quoted multi-line fields using a declared schema.

    String cells equal (whole, case-sensitive) to one of ``null_tokens`` become
    null; other cells keep their text exactly (white space, backslashes, quotes).
    With ``place``, ``_file`` and ``_place`` tell where each record stands and ``_saved``
    when its file was written last; places grow within a file and have no gaps there.
    """
    df = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY).schema(schema).csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c == _EMPTY, F.lit("")).otherwise(c)
            if null_tokens:
                c = F.when(c.isin(null_tokens), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(field.name))
    if place:
        cols += [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_saved"),
                 F.monotonically_increasing_id().alias("_place")]
    return df.select(*cols)


def files_by_header(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The CSV files at ``path`` (a file, a folder or a pattern) by their headers: (column names, files).

    Part files that were edited one by one may have different headers. A header is the
    first line of its file. Only headers and file names reach the driver.
    """
    lines = spark.read.options(**EDITED_FILES).text(path).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("place"))
    headers = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("header")
    found = []
    for row in groups.collect():
        files = [unquote(f) for f in row["files"]]
        found.append((spark.read.options(**CSV_OPTIONS).csv(files[0]).columns, files))
    return found


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def read_by_header(spark: SparkSession, path: str) -> DataFrame:
    """The item columns of the CSV files at ``path``, found by name in each file's header (see ``conform_schema``)."""
    parts = [conform_schema(read_csv(spark, files, text_schema(columns))) for columns, files in files_by_header(spark, path)]
    out = parts[0] if parts else spark.createDataFrame([], ITEM_TABLE_SCHEMA)
    for part in parts[1:]:
        out = out.union(part)
    return out


def read_items_csv(spark: SparkSession, path: str, schema: StructType = EXPORT_SCHEMA) -> DataFrame:
    """Exported item CSVs as a typed item table; pandas-style null tokens become null."""
    return read_csv(spark, path, schema, NULL_TOKENS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV a spreadsheet and ``read_csv`` read back exactly: header, doubled quotes,
    empty string quoted and null as an empty field."""
    (df.write.mode("errorifexists").option("header", "true").option("quote", '"').option("escape", '"')
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


ITEM_TABLE_SCHEMA = text_schema(ITEM_COLUMNS)


def materialize_items(spark: SparkSession, target: str, build) -> DataFrame:
    """The editable item table in ``target``: written once from ``build()``, reused after.

    * If a copy was committed in ``target`` earlier, it is read back, edits included.
    * Else, if ``target`` holds CSV files of its own (a table made by hand), they are read.
      Either way columns are found by their headers: their order is free, missing ones
      are null and extra ones are dropped.
    * Else ``build()`` is written as a new copy (CSV, so it can be edited) and
      committed. A copy whose write stopped half-way has no commit and is never
      read; the next run writes a complete copy beside it. ``build`` is only
      called in this case, so logs and tasks are not read when a copy exists.
    """
    copies = VersionedTable(spark, target)
    latest = copies.latest()
    if latest is None:
        try:
            return read_by_header(spark, os.path.join(target, "*.csv"))
        except AnalysisException:  # no table of its own
            pass
        path = os.path.join(target, f"copy-{uuid.uuid4().hex}")
        write_csv(conform_schema(build()), path)
        rows = spark.read.options(**CSV_OPTIONS).schema(ITEM_TABLE_SCHEMA).csv(path).count()
        record = spark.createDataFrame([(1, path, rows)], "version long, path string, rows long")
        record.coalesce(1).write.mode("append").parquet(copies.commits_path)
        latest = (1, path)
    return read_by_header(spark, latest[1])
