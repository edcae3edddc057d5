"""CSV reading, the editable item copy, catalog loading and versioned tables."""

import os
import tempfile

from pyspark.sql import functions as F
from rubrica.plans import review
from rubrica.schemas import ITEM_COLUMNS
from rubrica.sources import catalog
from rubrica.sources.csv_items import ITEM_TABLE_SCHEMA, read_items_csv, write_csv
from rubrica.sources.versioned import VersionedTable
from tests.oracle import spark_rows


def test_read_items_csv_tokens_and_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "items.csv")
    # Made-up export rows for the test: quotes, a line break, a trailing backslash and null tokens.
    body = ('row_id,dataset_name,No,Soal,Jawaban,Jawaban_Salah,SPK,SAL,Final_Feedback_Type,Generated_Feedback,'
            'dict_generated_feedback\n'
            '1,"4O","1","say ""hi""\nnext line","a\\","","N/A","NaN"," x ",,"{\'Feedback\': \'ok\'}"\n'
            '2,"4O","#N/A","n/a","nan","null","None","NULL","<NA>","-1.#IND","NA"\n')
    with open(path, "w") as fh:
        fh.write(body)
    rows = read_items_csv(spark, path).orderBy("row_id").collect()
    assert rows[0].Soal == 'say "hi"\nnext line' and rows[0].Jawaban == "a\\"
    assert rows[0].Jawaban_Salah is None and rows[0].SPK is None and rows[0].SAL is None
    assert rows[0].Final_Feedback_Type == " x " and rows[0].Generated_Feedback is None
    assert all(rows[1][c] is None for c in ITEM_COLUMNS)


def test_materialize_items_writes_once_and_reuses(spark, sf001):
    target = tempfile.mkdtemp(prefix="copy-target-")
    first = review.materialize_items(spark, sf001, target)
    expected = review.build_items_from_logs(spark, sf001)
    assert spark_rows(first) == spark_rows(expected)
    # A half-written copy (no commit) next to the real one is ignored.
    os.makedirs(os.path.join(target, "copy-unfinished"))
    again = review.materialize_items(spark, sf001, target)
    assert spark_rows(again) == spark_rows(first)
    assert VersionedTable(spark, target).commits().count() == 1


def test_materialize_items_reuses_hand_made_table(spark, sf001):
    target = tempfile.mkdtemp(prefix="hand-")
    # A made-up hand-edited table for the test.
    with open(os.path.join(target, "items.csv"), "w") as fh:
        fh.write('No,Soal,SPK,extra\n"1","edited problem",,"x"\n')
    out = review.materialize_items(spark, sf001, target).collect()
    assert len(out) == 1
    row = out[0]
    assert row.No == "1" and row.Soal == "edited problem" and row.SPK == "N/A" and row.SAL == "N/A"
    assert row.dict_generated_feedback is None and list(row.asDict()) == ITEM_COLUMNS


def test_csv_round_trip_keeps_nulls_blanks_and_breaks(spark):
    # Made-up rows for the test.
    rows = [("1", "", None, " padded ", "a\nb\n", "q\"uote", "\\frac", None, "x")]
    df = spark.createDataFrame(rows, ITEM_TABLE_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="rt-"), "copy")
    write_csv(df, path)
    from rubrica.sources.csv_items import read_csv
    assert spark_rows(read_csv(spark, path, ITEM_TABLE_SCHEMA)) == spark_rows(df)


def test_load_catalog_resolves_each_export(spark):
    # Two made-up exports for the test with differing headers.
    a = spark.createDataFrame([(1, "1", "p", "w", "c", "T")],
                              "row_id long, No string, Soal_x string, Student_Answer string, "
                              "correct_answer string, `Final Feedback-Type` string")
    b = spark.createDataFrame([(2, "2", None, "q", "Verification")],
                              "row_id long, No string, Soal string, Jawaban string, jenis_feedback string")
    out = {r.dataset_name: r for r in catalog.load_catalog([("A", a), ("B", b)]).collect()}
    assert out["A"].Soal == "p" and out["A"].Jawaban_Salah == "w" and out["A"].Jawaban == "c"
    assert out["A"].Final_Feedback_Type == "T" and out["A"].source_row == 1
    assert out["B"].Soal is None and out["B"].Final_Feedback_Type == "Verification"
    assert out["B"].Jawaban_Salah is None and out["B"].dict_generated_feedback is None


def test_versioned_table_reads_only_committed(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    table = VersionedTable(spark, root)
    assert table.latest() is None
    table.write(spark.range(3).withColumn("v", F.lit(1)), 1, count_rows=True)
    table.write(spark.range(5).withColumn("v", F.lit(2)), 2, count_rows=True)
    version, path = table.latest()
    assert version == 2 and spark.read.parquet(path).count() == 5
    assert table.latest(before=2)[0] == 1 and table.has(1) and not table.has(3)
    assert table.committed_rows() == 8
