"""Adjusted item scores against a dense least-squares solution. The small tables are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rubrica.operators.leniency import teacher_adjusted_item_scores
from rubrica.plans import insights
from rubrica.schemas import RATINGS
from rubrica.sources.tables import Tables


def dense_scores(rows):
    """{item: (ratings, score, first teacher of the group)} from (item, teacher, value)."""
    items, teachers = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    group = {t: t for t in teachers}
    for _ in teachers:
        for item in items:
            linked = {t for i, t, _ in rows if i == item}
            first = min(group[t] for t in linked)
            old = {group[t] for t in linked}
            group = {t: first if g in old else g for t, g in group.items()}
        if all(len({group[t] for i, t, _ in rows if i == item}) == 1 for item in items):
            break
    matrix = np.zeros((len(rows) + len(teachers), len(items) + len(teachers)))
    values = np.zeros(len(matrix))
    for k, (item, teacher, value) in enumerate(rows):
        matrix[k, items.index(item)] = matrix[k, len(items) + teachers.index(teacher)] = 1
        values[k] = value
        matrix[len(rows) + teachers.index(group[teacher]), len(items) + teachers.index(teacher)] += 1
    solution = np.linalg.lstsq(matrix, values, rcond=None)[0]
    return {item: (sum(r[0] == item for r in rows), solution[i], min(group[t] for j, t, _ in rows if j == item))
            for i, item in enumerate(items)}


def check(scores, annotations):
    got = {}
    for r in scores.collect():
        got.setdefault(r.criterion, {})[r.dataset_name, r.row_index] = (r.ratings, r.score, r.group_teacher)
    saved = annotations.collect()
    for criterion in RATINGS:
        rows = [((r.dataset_name, r.row_index), r.teacher_name, r[criterion]) for r in saved if r[criterion] is not None]
        want = dense_scores(rows) if rows else {}
        assert set(want) == set(got.get(criterion, {}))
        for item, (ratings, score, group) in want.items():
            assert got[criterion][item][::2] == (ratings, group)
            assert got[criterion][item][1] == pytest.approx(score, abs=1e-5)


def test_tables_match_a_dense_solution(spark, odd_dir):
    check(insights.teacher_adjusted_item_scores(spark, odd_dir), Tables(spark, odd_dir).annotations)


def table(spark, rows):
    df = spark.createDataFrame(rows, "teacher_name string, dataset_name string, row_index long, relevancy int, accuracy int")
    return df.select("*", *[F.lit(None).cast("int").alias(r) for r in RATINGS[2:]])


def test_chain_of_teachers_and_groups_apart(spark):
    chain = [(f"t{k + d:02}", "d", k, (k * 7 + d * 3) % 4 + 1, None) for k in range(12) for d in (0, 1)]
    apart = [("alone", "e", 1, 2, 1), ("alone", "e", 2, 4, 0), ("alone", "e", 2, 3, 0), ("x", "f", 1, 1, None), ("y", "f", 1, 4, None)]
    df = table(spark, chain + apart)
    check(teacher_adjusted_item_scores(df), df)


def test_no_ratings(spark):
    assert teacher_adjusted_item_scores(table(spark, [("t", "d", 1, None, None)])).count() == 0
    assert teacher_adjusted_item_scores(table(spark, [])).count() == 0
