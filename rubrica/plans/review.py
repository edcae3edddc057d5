"""Jobs over the review datasets: items, sample, queues and progress.

Every job takes the SparkSession and the folder holding the input tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubrica.functions.ids import canonical_id
from rubrica.operators import items as it
from rubrica.operators import workload as wl
from rubrica.operators.sampling import SAMPLE_SIZE, SEED, stratified_sample
from rubrica.plans import store
from rubrica.schemas import ITEM_COLUMNS
from rubrica.sources.tables import Tables, table_path


def log_items(spark: SparkSession, base: str) -> DataFrame:
    """Student Raw items (item_number + nine item columns), written once per session."""
    t = Tables(spark, base)
    return store.materialize(spark, "student_raw_items", (base,),
                             lambda: it.build_items_from_logs(it.join_logs_tasks(t.student_logs, t.tasks)))


def items(spark: SparkSession, base: str) -> DataFrame:
    """All items of the five datasets with source_row and canonical item_id."""
    return it.all_items(Tables(spark, base).feedback_items, log_items(spark, base))


def catalog(spark: SparkSession, base: str, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """The review sample, written as a table partitioned by dataset_name."""
    return store.materialize(spark, "review_catalog", (base, n, seed),
                             lambda: wl.review_catalog(items(spark, base), n=n, seed=seed),
                             partition_by=["dataset_name"])


# ---- item building -------------------------------------------------------------------------

def join_logs_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Tutoring log rows with their task's solution (left join, null matches null, repeated tasks fan out)."""
    t = Tables(spark, base)
    logs = t.student_logs
    return it.join_logs_tasks(logs, t.tasks).select(*logs.columns, "solution")


def build_items_from_logs(spark: SparkSession, base: str) -> DataFrame:
    """Student Raw items: joined logs numbered 1..N in log order, as the nine item columns."""
    return log_items(spark, base).select(*ITEM_COLUMNS)


def materialize_items(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The Student Raw items as an editable CSV copy in ``target`` (a fresh folder by
    default): written from logs and tasks the first time, reused afterwards."""
    from rubrica.session import new_output_dir
    from rubrica.sources.csv_items import materialize_items as materialize_copy
    t = Tables(spark, base)
    folder = target or new_output_dir(spark, "student_raw_copy")
    return materialize_copy(spark, folder, lambda: it.build_items_from_logs(it.join_logs_tasks(t.student_logs, t.tasks))
                            .select(*ITEM_COLUMNS))


def build_review_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The review sample of all five datasets (at most ten rows per dataset and stored type)."""
    return catalog(spark, base)


def assign_item_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free 0- and 1-based positions of export rows within each dataset, in row_id order."""
    fi = Tables(spark, base).feedback_items.select("row_id", "dataset_name")
    return it.assign_item_numbers(fi).select("row_id", "dataset_name", "position", "item_number")


def canonicalize_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each export row's id in canonical text form ('1.0', ' 007 ' -> '1', '7')."""
    fi = Tables(spark, base).feedback_items
    return fi.select("row_id", "No", canonical_id("No").alias("item_id"))


def infer_feedback_type(spark: SparkSession, base: str) -> DataFrame:
    """Each export row's feedback type: the type column, else a leading bold heading, else 'N/A'."""
    fi = Tables(spark, base).feedback_items
    return it.infer_feedback_type(fi).select("row_id", "feedback_type")


def stratified_sample_job(spark: SparkSession, base: str, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Up to n export rows per dataset and stored type, ranked by md5 of '<seed>:<row_id>'."""
    fi = Tables(spark, base).feedback_items.select("row_id", "dataset_name", "Final_Feedback_Type")
    sample = stratified_sample(fi, ["dataset_name", "Final_Feedback_Type"], "row_id", n=n, seed=seed)
    return sample.select("row_id", "dataset_name", "Final_Feedback_Type", F.col("rank").cast("int"))


def resolve_columns(spark: SparkSession, base: str) -> DataFrame:
    """Normalised headers of the item sources and which one holds the feedback type."""
    rows = []
    for name in ["feedback_items", "student_logs", "tasks"]:
        # The headers are those of the files, whatever they are, not the declared ones.
        rows += it.header_table(name, spark.read.parquet(table_path(base, name)).columns)
    schema = "table_name string, header string, position int, normalized string, is_type_column boolean"
    return spark.createDataFrame(rows, schema)


def distinct_item_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct canonical ids of each full dataset with how many item rows carry them."""
    return wl.distinct_item_ids(items(spark, base))


def duplicate_item_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids on two or more export lines, how many lines, how many distinct contents, first row."""
    fi = Tables(spark, base).feedback_items.withColumn("item_id", canonical_id("No")) \
        .where(F.col("item_id").isNotNull())
    key = ["dataset_name", "item_id"]
    # Narrow pass first: only ids on two or more lines have their texts compared.
    repeated = (fi.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row_id"))
                .where(F.col("rows") >= 2))
    content = [c for c in ITEM_COLUMNS if c != "No"]
    variants = (fi.join(repeated.select(*key), key, "left_semi").select(*key, *content).distinct()
                .groupBy(*key).agg(F.count(F.lit(1)).alias("variants")))
    return repeated.join(variants, key).select(*key, "rows", "variants", "first_row_id")


def lookup_items(spark: SparkSession, base: str) -> DataFrame:
    """For every rated (dataset, row), the first item row carrying that id."""
    return wl.lookup_items(Tables(spark, base).annotations, items(spark, base))


# ---- teacher workload ----------------------------------------------------------------------

def _inputs(spark, base):
    t = Tables(spark, base)
    return t.assignments, t.annotations, catalog(spark, base)


def annotated_ids(spark: SparkSession, base: str, teacher_name: str | None = None,
                  dataset_name: str | None = None) -> DataFrame:
    """Distinct item ids each teacher rated in each dataset (optionally for one teacher or dataset)."""
    ann = Tables(spark, base).annotations
    if teacher_name is not None:
        ann = ann.where(F.col("teacher_name") == teacher_name)
    if dataset_name is not None:
        ann = ann.where(F.col("dataset_name") == dataset_name)
    return wl.annotated_keys(ann)


def completed_items(spark: SparkSession, base: str) -> DataFrame:
    """Per teacher and dataset, rated ids that are in the current sample."""
    _, ann, cat = _inputs(spark, base)
    return wl.completed_items(ann, cat)


def pending_items(spark: SparkSession, base: str) -> DataFrame:
    """Per assigned teacher and dataset, sample ids not rated yet."""
    return wl.pending_items(*_inputs(spark, base))


def attach_annotations(spark: SparkSession, base: str) -> DataFrame:
    """Every assigned teacher's sample ids with that teacher's saved ratings and comment, or nulls."""
    return wl.attach_annotations(*_inputs(spark, base))


def work_queue(spark: SparkSession, base: str) -> DataFrame:
    """Each assigned teacher's queue per dataset: rated ids first, then pending, each in id order."""
    q = wl.work_queue(*_inputs(spark, base))
    return q.select(*wl.PAIR, "item_id", "done", F.col("position").cast("int"))


def queue_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """Previous and next (wrapping) item of every queue entry."""
    q = wl.queue_neighbors(wl.work_queue(*_inputs(spark, base)))
    return q.select(*wl.PAIR, "item_id", "prev_item_id", "next_item_id")


def open_review_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The whole review session per assigned teacher and dataset: queue, status, start and neighbours."""
    return wl.open_review_sessions(*_inputs(spark, base))


def annotation_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per assigned teacher and dataset: rated, total, remaining, progress ratio and done flag."""
    return wl.annotation_progress(*_inputs(spark, base))


def pending_workload_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset: assigned teachers, remaining work, finished teachers, largest backlog, mean progress."""
    return wl.pending_workload_balance(annotation_progress(spark, base))


def type_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Sample rows per dataset and stored feedback type, largest first."""
    return wl.type_distribution(catalog(spark, base)).select(
        "dataset_name", "feedback_type", "items", F.col("rank").cast("int"))


def sort_item_ids(spark: SparkSession, base: str) -> DataFrame:
    """Sample ids per dataset with their place in id order (integers numerically, then text)."""
    return wl.sort_item_ids(catalog(spark, base))


def orphan_annotations(spark: SparkSession, base: str) -> DataFrame:
    """Annotations outside the current sample, and whether the full dataset has their id."""
    t = Tables(spark, base)
    return wl.orphan_annotations(t.annotations, catalog(spark, base), items(spark, base))
