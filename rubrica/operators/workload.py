"""Review work per teacher: sample, completed and pending items, queues, progress.

All jobs take the review sample (``review_catalog``) as a written table. It
holds at most ``n`` rows per dataset and feedback type, so its size is checked
by its bytes and it is broadcast to the teacher-side joins; the
annotation side is never shuffled to one task per dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rubrica.functions.ids import id_order, id_text
from rubrica.operators.joins import broadcast_if_small
from rubrica.operators.sampling import SAMPLE_SIZE, SEED, stratified_sample
from rubrica.schemas import ITEM_COLUMNS, RATINGS
from rubrica.session import written_once

PAIR = ["teacher_name", "dataset_name"]
CATALOG_COLUMNS = ["dataset_name", "source_row", "item_id", *ITEM_COLUMNS]


def review_catalog(items: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Up to ``n`` rows per dataset and stored feedback type (exact text, null
    types dropped), ranked by md5 of '<seed>:<source_row>'.

    The rows are chosen by their numbers alone; texts are read for the chosen ones only.
    Rows that share a number count one by one, so the few fetched rows are cut once more.
    """
    strata = ["dataset_name", "Final_Feedback_Type"]
    numbers = stratified_sample(items.select(*strata, "source_row"), strata, "source_row", n=n, seed=seed)
    chosen = broadcast_if_small(written_once(numbers.select("dataset_name", "source_row"), "sampled_numbers"))
    fetched = items.alias("i").join(chosen.alias("c"), F.expr(
        "i.dataset_name = c.dataset_name and i.source_row <=> c.source_row"), "left_semi")
    return stratified_sample(fetched, strata, "source_row", n=n, seed=seed).select(*CATALOG_COLUMNS)


def review_round(exports: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """The review sample of ``exports`` (see ``sources.catalog.read_exports``).

    An export without a feedback-type column can't be balanced, so it is reviewed whole.
    """
    whole = exports.where(~F.col("typed")).select(*CATALOG_COLUMNS)
    return review_catalog(exports.where("typed"), n, seed).union(whole)


def sample_ids(catalog: DataFrame) -> DataFrame:
    """Distinct non-null item ids per dataset of the sample (small; broadcast after a size check)."""
    ids = catalog.where(F.col("item_id").isNotNull()).select("dataset_name", "item_id").distinct()
    return broadcast_if_small(ids)


def annotated_keys(annotations: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """(teacher_name, dataset_name, item_id) of every saved rating, item_id as decimal text.

    With ``catalog``, only ratings of sample ids are kept; the broadcast semi-join
    filters them on the map side, so the de-duplication shuffles sampled keys only.
    """
    keys = annotations.select(*PAIR, id_text("row_index").alias("item_id"))
    if catalog is not None:
        keys = keys.join(sample_ids(catalog), ["dataset_name", "item_id"], "left_semi")
    return keys.distinct()


def assignment_pairs(assignments: DataFrame) -> DataFrame:
    return assignments.select(*PAIR).distinct()


def pair_items(assignments: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per assigned (teacher, dataset) and distinct sample id of that dataset."""
    return assignment_pairs(assignments).join(sample_ids(catalog), "dataset_name")


def completed_items(annotations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rated ids that are in the current sample, per teacher and dataset."""
    return annotated_keys(annotations, catalog).select(*PAIR, "item_id")


def pending_items(assignments: DataFrame, annotations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sample ids an assigned teacher has not rated yet."""
    return (pair_items(assignments, catalog).join(annotated_keys(annotations, catalog), [*PAIR, "item_id"], "left_anti")
            .select(*PAIR, "item_id"))


def item_status(assignments: DataFrame, annotations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every assigned pair's sample ids with ``done`` telling whether the teacher rated it."""
    done = annotated_keys(annotations, catalog).withColumn("done", F.lit(True))
    return (pair_items(assignments, catalog).join(done, [*PAIR, "item_id"], "left")
            .withColumn("done", F.coalesce("done", F.lit(False))))


def work_queue(assignments: DataFrame, annotations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Queue per pair: rated items first, then pending, each in id order; position 1 starts.

    The window is per (teacher, dataset) over sample ids only, so each group is
    bounded by the sample size of one dataset.
    """
    status = item_status(assignments, annotations, catalog)
    w = Window.partitionBy(*PAIR).orderBy(F.col("done").desc(), *id_order("item_id"))
    return status.withColumn("position", F.row_number().over(w))


def queue_neighbors(queue: DataFrame) -> DataFrame:
    """Previous item (none at the head) and next item (wrapping to the head) of each queue entry."""
    w = Window.partitionBy(*PAIR).orderBy("position")
    head = F.first("item_id").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (queue.withColumn("prev_item_id", F.lag("item_id").over(w))
            .withColumn("next_item_id", F.coalesce(F.lead("item_id").over(w), head)))


def open_review_sessions(assignments: DataFrame, annotations: DataFrame, catalog: DataFrame) -> DataFrame:
    q = queue_neighbors(work_queue(assignments, annotations, catalog))
    return q.select(*PAIR, "item_id", F.col("position").cast("int").alias("position"),
                    F.when(F.col("done"), "Annotated").otherwise("Pending").alias("status"),
                    (F.col("position") == 1).alias("is_start"), "prev_item_id", "next_item_id")


def annotation_progress(assignments: DataFrame, annotations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per assigned pair: annotated, total (sample rows), remaining, clamped ratio, done.

    The per-dataset totals are one row per dataset; AQE broadcasts them on their
    measured size, so no hint is needed.
    """
    per_dataset = catalog.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("total"), F.count_distinct("item_id").alias("ids"))
    annotated = completed_items(annotations, catalog).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("annotated"))
    rows = (assignment_pairs(assignments)
            .join(per_dataset, "dataset_name", "left")
            .join(annotated, PAIR, "left")
            .select(*PAIR,
                    F.coalesce("annotated", F.lit(0)).cast("long").alias("annotated"),
                    F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                    F.coalesce("ids", F.lit(0)).cast("long").alias("ids")))
    ratio = F.when(F.col("total") > 0, F.col("annotated") / F.col("total")).otherwise(F.lit(0.0))
    return rows.select(*PAIR, "annotated", "total",
                       (F.col("ids") - F.col("annotated")).alias("remaining"),
                       F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0)).cast("double").alias("ratio"),
                       ((F.col("ids") - F.col("annotated")) == 0).alias("done"))


def pending_workload_balance(progress: DataFrame) -> DataFrame:
    return progress.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("teachers"),
        F.sum("remaining").cast("long").alias("remaining_total"),
        F.count(F.when(F.col("done"), 1)).alias("done_teachers"),
        F.max("remaining").cast("long").alias("max_remaining"),
        F.avg("ratio").alias("mean_ratio"))


def attach_annotations(assignments: DataFrame, annotations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every assigned pair's sample ids with that teacher's saved ratings and comment, or nulls."""
    saved = annotations.select(*PAIR, id_text("row_index").alias("item_id"), *RATINGS, "teacher_comments",
                               F.lit(True).alias("annotated"))
    return (pair_items(assignments, catalog).join(saved, [*PAIR, "item_id"], "left")
            .select(*PAIR, "item_id", F.coalesce("annotated", F.lit(False)).alias("annotated"), *RATINGS,
                    "teacher_comments"))


def type_distribution(catalog: DataFrame) -> DataFrame:
    """Sample rows per dataset and stored type ('Unknown' for null), largest first."""
    counts = (catalog.withColumn("feedback_type", F.coalesce("Final_Feedback_Type", F.lit("Unknown")))
              .groupBy("dataset_name", "feedback_type").agg(F.count(F.lit(1)).alias("items")))
    w = Window.partitionBy("dataset_name").orderBy(F.col("items").desc(), F.col("feedback_type").asc())
    return counts.withColumn("rank", F.row_number().over(w))


def sort_item_ids(catalog: DataFrame) -> DataFrame:
    """Sample ids per dataset with their 1-based place in id order."""
    ids = catalog.where(F.col("item_id").isNotNull()).select("dataset_name", "item_id").distinct()
    w = Window.partitionBy("dataset_name").orderBy(*id_order("item_id"))
    return ids.withColumn("sort_position", F.row_number().over(w).cast("long"))


def first_items(items: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Per dataset and canonical id, the item row with the smallest source_row.

    A partially aggregated min over a struct, so a repeated id never gathers its
    rows in one task. With ``requests`` (dataset_name, item_id), items are first
    cut to the requested ids, so only those carry their texts through the shuffle.
    """
    fields = ["source_row", *[c for c in ITEM_COLUMNS if c != "No"], "No"]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    wanted = items.where(F.col("item_id").isNotNull())
    if requests is not None:
        wanted = wanted.join(requests.select("dataset_name", "item_id").distinct(), ["dataset_name", "item_id"],
                             "left_semi")
    return (wanted.groupBy("dataset_name", "item_id").agg(best)
            .select("dataset_name", "item_id", *[F.col(f"_first.{c}").alias(c) for c in fields]))


def lookup_items(annotations: DataFrame, items: DataFrame) -> DataFrame:
    """The first item behind every rated (dataset, row_index)."""
    requests = annotations.select("dataset_name", id_text("row_index").alias("item_id")).distinct()
    return requests.join(first_items(items, requests), ["dataset_name", "item_id"]).select(
        "dataset_name", "item_id", "source_row", "Soal", "Jawaban", "Jawaban_Salah", "SPK", "SAL",
        "Final_Feedback_Type", "Generated_Feedback")


def distinct_item_ids(items: DataFrame) -> DataFrame:
    return (items.where(F.col("item_id").isNotNull()).groupBy("dataset_name", "item_id")
            .agg(F.count(F.lit(1)).alias("rows")))


def orphan_annotations(annotations: DataFrame, catalog: DataFrame, items: DataFrame) -> DataFrame:
    """Annotations whose id is not in their dataset's sample; in_dataset tells whether
    the full dataset has it (so only sampling left it out)."""
    keyed = annotations.select("id", *PAIR, "row_index", id_text("row_index").alias("item_id"))
    outside = keyed.join(sample_ids(catalog), ["dataset_name", "item_id"], "left_anti")
    known = items.where(F.col("item_id").isNotNull()).select("dataset_name", "item_id").distinct() \
        .withColumn("in_dataset", F.lit(True))
    return (outside.join(known, ["dataset_name", "item_id"], "left")
            .select("id", *PAIR, "row_index", F.coalesce("in_dataset", F.lit(False)).alias("in_dataset")))
