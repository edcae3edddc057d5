"""Review files, exports found by their headers, united and published ratings, on rows made up for the tests."""

import csv
import datetime as dt
import glob
import hashlib
import hmac
import math
import os
import re
import sys
import unicodedata
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rubrica.operators import identities, studies
from rubrica.operators.answers import check_wrong_answers
from rubrica.operators.relink import relink
from rubrica.operators.workload import review_round
from rubrica.plans import offline, ratings, review
from rubrica.schemas import ITEM_COLUMNS, RATINGS, TABLES
from rubrica.sources.catalog import read_exports
from rubrica.sources.csv_items import materialize_items
from rubrica.sources.tables import Tables
from tests.oracle import spark_rows

NOW = dt.datetime(2025, 9, 1, 8)


def annotations(spark, *rows):
    """Made-up ratings; columns that a row doesn't name are null."""
    default = {"timestamp": NOW, "created_at": NOW, "dataset_name": "4O", "row_index": 1, "teacher_name": "Ani"}
    names = TABLES["annotations"].fieldNames()
    return spark.createDataFrame([tuple((default | {"id": i} | r).get(n) for n in names) for i, r in enumerate(rows)], TABLES["annotations"])


# ---- files ---------------------------------------------------------------------------------------

def edit(folder, change):
    for path in glob.glob(os.path.join(folder, "**", "*.csv"), recursive=True):
        with open(path, newline="") as file:
            rows = list(csv.DictReader(file))
        if rows:
            rows = [change(r) for r in rows]
            with open(path, "w", newline="") as file:
                writer = csv.DictWriter(file, rows[0].keys())
                writer.writeheader()
                writer.writerows(rows)


def made_up_items(spark):
    return spark.createDataFrame([(str(i), f"soal {i}", f"benar {i}", f"salah {i}") for i in range(4)],
                                 "No string, Soal string, Jawaban string, Jawaban_Salah string").repartition(2)


@pytest.mark.parametrize("change, expected", [
    (lambda r: dict(reversed(r.items())), ("soal 1", "benar 1", "salah 1")),
    (lambda r: {k: v for k, v in r.items() if k != "Jawaban"}, ("soal 1", None, "salah 1")),
    (lambda r: {"catatan": "x", **r}, ("soal 1", "benar 1", "salah 1")),
])
def test_edited_copy_is_read_by_its_header(spark, tmp_path, change, expected):
    target = str(tmp_path / "edited copy")
    materialize_items(spark, target, lambda: made_up_items(spark))
    edit(target, change)
    again = materialize_items(spark, target, lambda: pytest.fail("the copy must be reused"))
    assert again.columns == ITEM_COLUMNS and again.count() == 4
    assert tuple(again.where("No = '1'").first()[1:4]) == expected


def test_part_files_edited_differently(spark, tmp_path):
    target = str(tmp_path / "copy")
    materialize_items(spark, target, lambda: made_up_items(spark))
    part = sorted(glob.glob(os.path.join(target, "**", "*.csv"), recursive=True))[0]
    edit(os.path.dirname(part), lambda r: r)
    with open(part, newline="") as file:
        rows = list(csv.DictReader(file))
    with open(part, "w", newline="") as file:
        writer = csv.DictWriter(file, ["Jawaban_Salah", "Jawaban", "Soal", "No"], extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    found = materialize_items(spark, target, None).select("No", "Soal", "Jawaban", "Jawaban_Salah")
    assert spark_rows(found) == spark_rows(made_up_items(spark))


def test_review_round_from_named_files(spark, tmp_path):
    catalog = spark.createDataFrame([("A", "typed export.csv", False), ("B", "plain.csv", False), ("Logs", "edited", True)],
                                    "dataset_name string, source_file string, from_logs boolean")
    typed = "Final_Feedback_Type,No,Soal\n" + "".join(f'Verification, {i}.0 ,"baris\n{i}"\n' for i in range(15)) + ",99,tanpa tipe\n"
    (tmp_path / "typed export.csv").write_text(typed)
    (tmp_path / "plain.csv").write_text("Soal_x,SPK\nsatu,\ndua,High\n")
    os.mkdir(tmp_path / "edited")
    (tmp_path / "edited" / "part-0.csv").write_text("No,SPK,Final_Feedback_Type\n7,,x\n")
    (tmp_path / "edited" / "part-1.csv").write_text("Final_Feedback_Type,No\ny,8\n")
    (tmp_path / "unnamed.csv").write_text("No\n1\n")
    before = {p: (tmp_path / "edited" / p).read_text() for p in os.listdir(tmp_path / "edited")}
    rows = review_round(read_exports(spark, catalog, str(tmp_path))).collect()
    chosen = sorted(range(15), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())[:10]
    found = {(r["dataset_name"], r["source_row"]): r for r in rows}
    assert set(found) == {("A", i) for i in chosen} | {("B", 0), ("B", 1), ("Logs", 0), ("Logs", 1)}
    for i in chosen:
        assert found["A", i]["item_id"] == str(i) and found["A", i]["Soal"] == f"baris\n{i}" and found["A", i]["SPK"] is None
    assert (found["B", 1]["item_id"], found["B", 1]["No"], found["B", 1]["Soal"], found["B", 0]["SPK"]) == ("1", None, "dua", None)
    assert [found["Logs", i]["item_id"] for i in (0, 1)] == ["7", "8"] and found["Logs", 1]["SPK"] == "N/A" == found["Logs", 0]["SAL"]
    assert before == {p: (tmp_path / "edited" / p).read_text() for p in before}


def read_files(folder):
    files = {}
    for path in glob.glob(os.path.join(folder, "*", "*.csv")):
        assert os.path.dirname(path) not in files, "one file per teacher and dataset"
        with open(path, newline="", encoding="utf-8") as file:
            files[os.path.dirname(path)] = list(csv.DictReader(file))
    return files


def test_review_files_hold_the_queue(spark, tmp_path):
    texts = ["  outer ", 'says "yes", twice', "two\nlines\r\n", "back\\slash\\", "a,b", "", None, "\ttab"]
    rows = [(name, "4O", str(i), i + 1, text) for name in ("Bu Ani", "bu ani", "Bu-Ani", "Bu Ani.", "Bu/Ani", "敏") for i, text in enumerate(texts)]
    queue = spark.createDataFrame(rows, "teacher_name string, dataset_name string, item_id string, position int, feedback string")
    offline.write_review_files(queue.repartition(5), str(tmp_path / "files"))
    files = read_files(str(tmp_path / "files"))
    assert len({f.lower() for f in files}) == 6
    for lines in files.values():
        assert [int(x["position"]) for x in lines] == list(range(1, len(texts) + 1))
        assert [x["feedback"] for x in lines] == [t or "" for t in texts] and len({x["teacher_name"] for x in lines}) == 1


def test_review_queue_export(spark, sf001, tmp_path):
    queue = offline.review_queue_export(spark, sf001, str(tmp_path / "files"))
    pending = review.pending_items(spark, sf001)
    assert spark_rows(queue.select(*pending.columns)) == spark_rows(pending)
    order = review.sort_item_ids(spark, sf001)
    wrong = queue.join(order, ["dataset_name", "item_id"]).groupBy("teacher_name", "dataset_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "sort_position"))).alias("x")).where("x.sort_position <> array_sort(x.sort_position)")
    assert wrong.isEmpty()
    first = review.catalog(spark, sf001).groupBy("dataset_name", "item_id").agg(F.min_by(F.struct("SPK", "SAL", "Jawaban_Salah"), "source_row").alias("f"))
    assert queue.join(first, ["dataset_name", "item_id"]).where(
        "not (SPK <=> f.SPK and SAL <=> f.SAL and student_answer <=> f.Jawaban_Salah)").isEmpty()
    written = [{k: v or "" for k, v in line.items()} for lines in read_files(str(tmp_path / "files")).values() for line in lines]
    returned = [{k: "" if v is None else str(v) for k, v in r.asDict().items()} for r in queue.collect()]
    assert sorted(map(str, written)) == sorted(map(str, returned))


def test_ratings_come_back_from_files(spark, tmp_path):
    header = ["item_id", "teacher_name", "dataset_name", *RATINGS, "comment"]
    good = [" TINGGI ", "benar", "Sedang", "rendah", "", "Baik", " bagus\nsekali "]
    lines = [["3", "Ani ", "4O", *good], ["4", "Ani", "4O", "", " ", "", "", "", "", ""], ["5", "Ani", "4O", "", "MUNGKIN", "", "", "", "", "x"],
             ["Q-1", "Ani", "4O", *good], ["6", " ", "4O", *good], ["9" * 30, "Ani", "4O", *good], ["7", "Ani", "4O", *good]]
    os.makedirs(tmp_path / "my files" / "file=x")
    with open(tmp_path / "my files" / "file=x" / "part.csv", "w", newline="") as file:
        csv.writer(file).writerows([header, *lines])
    snapshot = annotations(spark, {"row_index": 3, "relevancy": 1}, {"row_index": 8})
    items = spark.createDataFrame([("4O", 0, "3", *[f"{c}" for c in ITEM_COLUMNS])],
                                  f"dataset_name string, source_row long, item_id string, {', '.join(f'{c} string' for c in ITEM_COLUMNS)}")

    def run(snapshot, name):
        result = offline.import_review_files(spark, str(tmp_path / "my files"), items, snapshot, str(tmp_path / name))
        return result, spark.read.schema(TABLES["annotations"]).parquet(str(tmp_path / name / "annotations"))

    result, merged = run(snapshot, "first")
    status = {r["item_id"]: r["status"] for r in result.collect() if r["teacher_name"].strip()}
    assert status == {"3": "saved", "4": "open", "5": "rejected", "Q-1": "rejected", "9" * 30: "rejected", "7": "saved"}
    reasons = {r["item_id"]: r["reasons"] for r in spark.read.parquet(str(tmp_path / "first" / "rejected")).collect()}
    assert reasons == {"5": ["accuracy"], "Q-1": ["item_id"], "6": ["teacher_name"], "9" * 30: ["item_id"]}
    rows = {r["row_index"]: r for r in merged.collect()}
    assert set(rows) == {3, 7, 8} and rows[3]["id"] == 0 and rows[3]["problem"] == "Soal" and rows[7]["problem"] == "nan"
    assert [rows[3][n] for n in RATINGS] == [3, 1, 2, 1, None, 3] and rows[3]["teacher_comments"] == "bagus\nsekali"
    assert spark_rows(run(merged, "second")[1]) == spark_rows(merged)


# ---- people --------------------------------------------------------------------------------------

def test_spellings_are_united(spark):
    rows = annotations(
        spark, {"teacher_name": "Bu Ani", "row_index": 1, "accuracy": 1, "timestamp": NOW, "created_at": NOW},
        {"teacher_name": "bu ani", "row_index": 1, "timestamp": NOW + dt.timedelta(1), "created_at": NOW - dt.timedelta(1)},
        {"teacher_name": "Bu Ani", "row_index": 2}, {"teacher_name": "ＢＵ  ANI", "row_index": 3}, {"teacher_name": "Budi", "row_index": 1})
    names = identities.spellings(rows)
    assert {r["spelling"]: r["teacher_name"] for r in names.collect()} == {
        "Bu Ani": "Bu Ani", "bu ani": "Bu Ani", "ＢＵ  ANI": "Bu Ani", "Budi": "Budi"}
    merged = identities.merge_identities(rows, names)
    found = {(r["teacher_name"], r["row_index"]): r for r in merged.collect()}
    both = found["Bu Ani", 1]
    assert len(found) == 4 and (both["merged"], both["accuracy"], both["id"]) == (2, None, 1)
    assert both["timestamp"] - both["created_at"] == dt.timedelta(2)
    again = identities.merge_identities(merged.drop("merged"), identities.spellings(merged))
    assert spark_rows(again.drop("merged")) == spark_rows(merged.drop("merged"))


def test_merged_annotations_follow_the_laws(spark, sf001):
    merged = ratings.merge_teacher_identities(spark, sf001)
    snapshot = ratings.ingest_rating_submissions(spark, sf001)
    assert merged.agg(F.sum("merged")).first()[0] == snapshot.count()
    key = lambda n: " ".join(unicodedata.normalize("NFKC", n).lower().split())
    spelled = {}
    for r in snapshot.groupBy("teacher_name").count().collect():
        spelled.setdefault(key(r["teacher_name"]), []).append((-r["count"], r["teacher_name"]))
    assert {r[0] for r in merged.select("teacher_name").distinct().collect()} == {min(v)[1] for v in spelled.values()}
    alone = [v[0][1] for v in spelled.values() if len(v) == 1]
    assert spark_rows(merged.where(F.col("teacher_name").isin(alone)).drop("merged")) == spark_rows(
        snapshot.where(F.col("teacher_name").isin(alone)))


def masked(text, names):
    """A plain version of masking: at each place the longest name that no letter or digit touches."""
    names, out, i = sorted({n.lower() for n in names if n}, key=len, reverse=True), "", 0
    while i < len(text):
        hit = next((n for n in names if text[i:i + len(n)].lower() == n and not text[:i][-1:].isalnum()
                    and not text[i + len(n):i + len(n) + 1].isalnum()), None)
        out += "[rater]" if hit else text[i]
        i += len(hit) if hit else 1
    return out


def test_names_are_masked(spark):
    names = ["Bu Ani", "Ani", "Bu Ani Sari", "Dr. X", "?!", "a.b\\E(c", "", "Budi", "Éva", "$1"]
    texts = ["kata bu ani sari dan Ani", "Anita, ani2, Bu Ani Saris", "DR. X? ?! budi/BUDI", "A.B\\e(C", "ÉVA éva Évas", "tanpa nama", "",
             "bu  ani", "costs $1", "Ani" * 3, "(ani)_ani-ani"]
    comments = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)] + [(99, None)], "i int, c string")
    found = identities.mask_names(comments, "c", spark.createDataFrame([(n,) for n in names], "n string"))
    assert {r["i"]: r["c"] for r in found.collect()} == {i: masked(t, names) for i, t in enumerate(texts * 2)} | {99: None}


def test_release_hides_teachers(spark, sf001):
    source = Tables(spark, sf001).annotations
    secret = b"only for this test"  # made up
    rows = identities.release(source, Tables(spark, sf001).dataset_catalog, secret).collect()
    names = [r[0] for r in source.select("teacher_name").distinct().collect()]
    assert len(rows) == source.count() and len({r["rater"] for r in rows}) == len(names)
    assert {r["rater"] for r in rows} == {hmac.new(secret, n.encode(), "sha256").hexdigest() for n in names}
    expected = sorted(str(masked(c, names) if c else c) for (c,) in source.select("teacher_comments").collect())
    assert sorted(str(r["comment"]) for r in rows) == expected
    assert not any(r[t] == "nan" for r in rows for t in ("problem", "student_answer", "correct_answer", "generated_feedback"))


# ---- studies -------------------------------------------------------------------------------------

ANSWERS = [("1/2", "2/4"), ("0,5", "0.50"), ("1/3", "0.3333"), (" 1 1/2 kg", "1.5"), ("5 cm", "5 CM"), ("5 cm", "5 m"), ("5cm²", "5"),
           ("-1 1/2", "-3/2"), ("-0", "0"), ("1/0", "1"), ("tidak tahu", "1"), (None, "1"), ("1", "  "), ("1 2", "1"), ("1.2.3", "1"),
           ("1" * 60 + "/" + "3" * 60, "1/3"), ("1" * 5000, "1" * 4999 + "2"), ("0" * 50 + "7", "7,0"), ("٣", "3"), ("- 5", "5"), ("5 %", "5")]


def verdict(right, wrong):
    values = []
    for text in (right, wrong):
        text = (text or "").strip()
        if not text:
            return "missing"
        m = re.fullmatch(r"(-?)(?:(\d+)(?:[.,](\d+))?|(?:(\d+) +)?(\d+)/(\d+))(?:\s*([^\W\d_]+[²³]*|[²³]+))?", text, re.ASCII if text.isascii() else 0)
        if not m or not re.fullmatch("[0-9]*", "".join(x or "" for x in m.groups()[1:6])) or (m[6] and not int(m[6])):
            values.append(None)
            continue
        value = Fraction(int(m[4] or 0) * int(m[6]) + int(m[5]), int(m[6])) if m[5] else Fraction(int(m[2] + (m[3] or "")), 10 ** len(m[3] or ""))
        values.append((-value if m[1] else value, (m[7] or "").lower()))
    if None in values:
        return "unreadable"
    (a, unit), (b, other) = values
    return "same" if a == b and (unit == other or not unit or not other) else "different"


def test_wrong_answers(spark, sf001):
    limit = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(0)
    rows = [("d", i, *pair) for i, pair in enumerate(ANSWERS)]
    table = spark.createDataFrame(rows, "dataset_name string, source_row long, Jawaban string, Jawaban_Salah string")
    assert {r["source_row"]: r["verdict"] for r in check_wrong_answers(table).collect()} == {i: verdict(a, b) for _, i, a, b in rows}
    items = review.items(spark, sf001)
    real = {(r[0], r[1]): verdict(r[2], r[3]) for r in items.select("dataset_name", "source_row", "Jawaban", "Jawaban_Salah").collect()}
    assert {(r[0], r[1]): r[2] for r in check_wrong_answers(items).collect()} == real and len(set(real.values())) > 2
    sys.set_int_max_str_digits(limit)


def test_sign_test():
    assert studies.sign_test(0, 0) is None and studies.sign_test(3, 3) == 1 and studies.sign_test(0, 5) == 2 / 32
    assert studies.sign_test(1, 9) == pytest.approx(2 * 11 / 1024, rel=1e-14)
    exact = Fraction(2 * sum(math.comb(3000, i) for i in range(1401)), 1 << 3000)
    assert studies.sign_test(1400, 1600) == pytest.approx(float(exact), rel=1e-12) and studies.sign_test(0, 100_000) == 0


def test_next_attempt_of_a_student_with_all_the_log(spark):
    rows = [(i, NOW + dt.timedelta(minutes=-i), "s", "t" if i % 10 else None, (i * 7) % 4, "Try-Again" if i % 2 else "try again") for i in range(200)]
    logs = spark.createDataFrame(rows, "log_id long, created_at timestamp, student_id string, task_id string, error_count int, feedback_type string")
    row = studies.feedback_next_attempt(logs.withColumn("feedback_given", F.lit("x"))).collect()
    assert len(row) == 1 and (row[0]["feedback_type"], row[0]["attempts"], row[0]["followed"]) == ("try again", 200, 179)
    assert row[0]["fewer"] + row[0]["equal"] + row[0]["more"] == row[0]["compared"] == 179


def test_relinked_ratings(spark):
    items = spark.createDataFrame(
        [("4O", "1", "a", None, "f"), ("4O", "1", "a", None, "f"), ("4O", "9", "b", "x", "f"), ("4O", "5", "c", "x", "f"), ("4O", "6", "c", "x", "f"),
         ("4O", "Q-1", "d", "x", "f")], "dataset_name string, item_id string, Soal string, Jawaban_Salah string, Generated_Feedback string")
    text = lambda p, a="x": {"problem": p, "student_answer": a, "generated_feedback": "f"}
    rows = annotations(spark, {"row_index": 1, **text("a", "nan")}, {"row_index": 2, **text("b")}, {"row_index": 3, **text("b")},
                       {"row_index": 4, **text("c")}, {"row_index": 5, **text("c")}, {"row_index": 7, **text("d")}, {"row_index": 8, **text("a", None)})
    found = {r["id"]: (r["status"], r["new_row_index"]) for r in relink(rows, items).collect()}
    assert found == {0: ("kept", 1), 1: ("replaced", None), 2: ("moved", 9), 3: ("ambiguous", None), 4: ("kept", 5), 5: ("lost", None),
                     6: ("replaced", None)}


def test_long_comments_are_not_broadcast_to_find_names(spark):
    # Made-up comments and names for the test.
    comments = spark.createDataFrame([("Ibu Sari says yes",), ("no names",), (None,)], "comment string")
    masked = identities.mask_names(comments, "comment", spark.createDataFrame([("ibu sari",), ("Budi",)], "name string"))
    assert sorted(str(r.comment) for r in masked.collect()) == ["None", "[rater] says yes", "no names"]
    plan = masked._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1 and "BuildLeft" not in plan
