"""Operator laws: joins, numbering, history, sampling, plans."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rubrica.operators import annotations, joins, sampling, sequence
from rubrica.plans import review
from rubrica.sources import catalog
from rubrica.sources.tables import Tables
from tests.oracle import spark_rows


def test_broadcast_goes_by_bytes(spark):
    texts = spark.range(10).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    assert 100_000 < joins.size_in_bytes(texts) < 110_000
    assert joins.size_in_bytes(texts.limit(0)) == 0
    hinted = [joins.broadcast_if_small(texts, size)._jdf.queryExecution().logical().toString() for size in (90_000, 200_000)]
    assert ["broadcast" in plan for plan in hinted] == [False, True]


@pytest.mark.parametrize("spacing", [1, 10**12])
def test_numbering_equals_row_number(spark, sf001, spacing):
    fi = Tables(spark, sf001).feedback_items.select((F.col("row_id") * spacing).alias("row_id"), "dataset_name")
    fi = fi.union(spark.createDataFrame([(5, None), (3, None)], fi.schema))
    got = sequence.number_rows(fi, [F.col("row_id")], ["dataset_name"], out="n")
    want = fi.withColumn("n", F.row_number().over(Window.partitionBy("dataset_name").orderBy("row_id")).cast("long"))
    assert spark_rows(got) == spark_rows(want)
    assert sequence.number_rows(fi.limit(0), [F.col("row_id")]).count() == 0


def test_global_rank_equals_row_number(spark, sf001):
    ann = Tables(spark, sf001).annotations
    order = [F.col("timestamp").desc(), F.col("dataset_name"), F.col("row_index"), F.col("teacher_name")]
    got = sequence.number_rows(ann, order, out="r").select("id", "r")
    want = ann.withColumn("r", F.row_number().over(Window.orderBy(*order)).cast("long")).select("id", "r")
    assert spark_rows(got) == spark_rows(want)


def test_history_of_busy_keys_equals_plain_history(spark, sf001):
    accepted = annotations.accepted_saves(Tables(spark, sf001).rating_submissions)
    assert accepted.groupBy(*annotations.KEY).count().where("count > 1").count() > 0
    assert spark_rows(annotations.history(accepted, busy=1)) == spark_rows(annotations.history(accepted))


def test_export_without_ids_counts_its_rows(spark):
    # A made-up export for the test.
    export = spark.createDataFrame([(70, "c"), (20, "a"), (30, "b")], "row_id long, Soal string")
    rows = catalog.load_catalog([("X", export)]).orderBy("source_row").collect()
    assert [(r.source_row, r.No, r.Soal) for r in rows] == [(20, "0", "a"), (30, "1", "b"), (70, "2", "c")]


def test_sample_laws(spark, sf001):
    fi = Tables(spark, sf001).feedback_items
    strata = ["dataset_name", "Final_Feedback_Type"]
    small = sampling.stratified_sample(fi, strata, "row_id", n=3)
    large = sampling.stratified_sample(fi, strata, "row_id", n=10)
    shuffled = sampling.stratified_sample(fi.repartition(7, "No"), strata, "row_id", n=10)
    sizes = {(r[0], r[1]): r[2] for r in fi.where(F.col("Final_Feedback_Type").isNotNull())
             .groupBy(*strata).count().collect()}
    got = {(r[0], r[1]): r[2] for r in large.groupBy(*strata).count().collect()}
    assert got == {k: min(v, 10) for k, v in sizes.items()}
    ids = lambda df: {r.row_id for r in df.select("row_id").collect()}
    assert ids(small) <= ids(large)
    assert ids(shuffled) == ids(large)


def test_sample_reads_texts_of_chosen_rows_only(spark, sf001):
    plan = review.wl.review_catalog(review.items(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    # Plans print the last step first: texts are cut to the chosen rows before anything is sorted or shuffled.
    assert "LeftSemi" in plan and "WindowGroupLimit" in plan
    below = plan[plan.index("LeftSemi"):]
    assert "Sort" not in below and "hashpartitioning" not in below


def test_no_python_udf_in_review_and_rating_jobs(spark, sf001):
    from rubrica.plans import insights, ratings
    for job in [review.annotation_progress, review.open_review_sessions, ratings.rejected_submission_summary,
                insights.rater_agreement, insights.teacher_rating_profile]:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_log_items_numbered_without_gaps(spark, sf001):
    numbered = review.log_items(spark, sf001)
    stats = numbered.agg(F.min("item_number"), F.max("item_number"), F.count(F.lit(1)),
                      F.count_distinct("item_number")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    joined = review.join_logs_tasks(spark, sf001).count()
    assert joined == stats[2]


def test_shuffle_partition_sizing():
    from rubrica.session import shuffle_partitions_for
    assert shuffle_partitions_for(10 ** 6) == 8
    assert shuffle_partitions_for(192 * 1024 * 1024 * 100) == 100
    assert shuffle_partitions_for(192 * 1024 * 1024 * 100 + 1) == 101


def test_spread_only_when_files_are_fewer_than_cores(spark):
    import tempfile
    from rubrica.operators.partitioning import spread
    cores = spark.sparkContext.defaultParallelism
    few = tempfile.mkdtemp(prefix="few-")
    spark.range(100).coalesce(1).write.mode("append").parquet(few)
    many = tempfile.mkdtemp(prefix="many-")
    spark.range(1000).repartition(cores + 2).write.mode("append").parquet(many)
    spread_plan = spread(spark.read.parquet(few))._jdf.queryExecution().optimizedPlan().toString()
    kept_plan = spread(spark.read.parquet(many))._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" in spread_plan
    assert "Repartition" not in kept_plan
    assert spread(spark.read.parquet(few)).count() == 100
