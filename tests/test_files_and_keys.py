"""Files that people open and edit, headers as they come, and keys at the edges."""

import datetime as dt
import os
import shutil

import pandas as pd
from pyspark.sql import functions as F

from rubrica.operators import annotations as an
from rubrica.plans import ratings, review
from rubrica.schemas import TABLES
from rubrica.sources.csv_items import materialize_items

NOW = dt.datetime(2025, 9, 1)


def annotation(spark, **values):
    """One made-up rating as an annotations table."""
    row = {f.name: values.get(f.name) for f in TABLES["annotations"].fields}
    row |= {"timestamp": NOW, "created_at": NOW}
    return spark.createDataFrame([tuple(row.values())], TABLES["annotations"])


def test_changed_logs_give_new_items(spark, data_root, tmp_path):
    folder = str(tmp_path / "tables")
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder, copy_function=shutil.copyfile)
    before = review.build_items_from_logs(spark, folder).count()
    kept = spark.read.parquet(os.path.join(folder, "student_logs.parquet")).orderBy("log_id").limit(4).toPandas()
    path = os.path.join(folder, "student_logs.parquet")
    os.chmod(path, 0o644)
    kept.to_parquet(path, coerce_timestamps="us")
    after = review.build_items_from_logs(spark, folder).count()
    assert 4 <= after < before


def test_export_opens_unchanged(spark, tmp_path):
    # Made-up comments with what a spreadsheet export tends to break.
    comments = ['  padded  ', 'says "yes", twice', "two\nlines", "back\\slash", ""]
    table = spark.createDataFrame(list(enumerate(comments)), "rank int, comment string")
    path = str(tmp_path / "export")
    ratings.export_csv(table, path)
    parts = [os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")]
    read = pd.concat(pd.read_csv(p, keep_default_na=False) for p in parts)
    assert read.sort_values("rank")["comment"].tolist() == comments


def test_edited_copy_is_read_back(spark, tmp_path):
    target = str(tmp_path / "copy")
    # A made-up item.
    build = lambda: spark.createDataFrame([("1", "Berapa 1+1?")], "No string, Soal string")
    assert materialize_items(spark, target, build).first()["Soal"] == "Berapa 1+1?"
    for folder, _, names in os.walk(target):
        for name in names:
            if name.endswith(".csv"):
                path = os.path.join(folder, name)
                text = open(path).read()
                open(path, "w").write(text.replace("Berapa 1+1?", "Berapa 2+2 ya?"))
    assert materialize_items(spark, target, build).collect()[0]["Soal"] == "Berapa 2+2 ya?"


def test_empty_dataset_name_stays(spark, tmp_path):
    snapshot = annotation(spark, id=1, teacher_name="A", dataset_name="", row_index=1, accuracy=1)
    batch = snapshot.drop("id", "created_at").withColumn("submission_id", F.lit(1).cast("long"))
    out = ratings.upsert_snapshot(snapshot, batch, str(tmp_path / "snapshot")).collect()
    assert [(r.id, r.dataset_name) for r in out] == [(1, "")]


def test_bulk_rating_gives_ids_of_its_own(spark, tmp_path):
    snapshot = annotation(spark, id=7, teacher_name="B", dataset_name="4O", row_index=3, accuracy=1)
    targets = (annotation(spark, teacher_name="A", dataset_name="4O", accuracy=1).drop("id", "created_at", "row_index")
               .select("*", F.explode(F.array(*[F.lit(i).cast("long") for i in (-2, 0, 5)])).alias("row_index"))
               .withColumns({"item_id": F.col("row_index").cast("string"), "saved": F.lit(True)}))
    out = ratings.apply_bulk(spark, targets, snapshot, str(tmp_path / "bulk")).collect()
    assert sorted(r.id for r in out) == [7, 8, 9, 10]


def test_partition_column_is_not_part_of_the_table(spark):
    table = annotation(spark, id=1, teacher_name="A", dataset_name="4O", row_index=1)
    assert an.with_partition(table).drop(an.PARTITION).columns == table.columns
