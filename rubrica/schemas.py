"""Declared schemas of the input tables and the rating rubric.

Inputs are always read with these schemas, never inferred, so a stray value
cannot change a column's type between runs.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

S, L, I, T, B = StringType(), LongType(), IntegerType(), TimestampType(), BooleanType()


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The nine item columns, in the order every item table is conformed to.
ITEM_COLUMNS = ["No", "Soal", "Jawaban", "Jawaban_Salah", "SPK", "SAL", "Final_Feedback_Type",
                "Generated_Feedback", "dict_generated_feedback"]

RATINGS = ["relevancy", "accuracy", "motivation", "demotivation", "guidance", "tone_style"]

# Rubric: criterion -> (lowest option, highest option, best option, labels of the options in ascending order).
# demotivation is the one scale where the lowest value is best.
RUBRIC = {
    "relevancy": (1, 4, 4, ["Sangat Rendah", "Rendah", "Tinggi", "Sangat Tinggi"]),
    "accuracy": (0, 1, 1, ["Salah", "Benar"]),
    "motivation": (1, 3, 3, ["Rendah", "Sedang", "Tinggi"]),
    "demotivation": (1, 3, 1, ["Rendah", "Sedang", "Tinggi"]),
    "guidance": (1, 3, 3, ["Rendah", "Sedang", "Tinggi"]),
    "tone_style": (1, 4, 4, ["Buruk", "Cukup", "Baik", "Sangat Baik"]),
}

# The five review datasets; the last one is built from tutoring logs.
DATASETS = ["RAG4O", "RAG5N", "4O", "5N", "Student Raw"]
LOG_DATASET = "Student Raw"

# The five documented feedback types.
FEEDBACK_TYPES = ["Response Contingent", "Topic Contingent", "Correct Response", "Verification", "Try Again"]

TABLES = {
    "dataset_catalog": _struct(("dataset_name", S), ("source_file", S), ("model_family", S), ("retrieval", B),
                               ("from_logs", B)),
    "feedback_items": _struct(("row_id", L), ("dataset_name", S), *[(c, S) for c in ITEM_COLUMNS]),
    "student_logs": _struct(("log_id", L), ("created_at", T), ("student_id", S), ("task_id", S), ("question", S),
                            ("student_answer", S), ("achievement_level_assessed", S), ("task_level", S),
                            ("error_count", I), ("feedback_type", S), ("feedback_given", S)),
    "tasks": _struct(("task_id", S), ("solution", S), ("task_level", S), ("topic", S)),
    "rating_submissions": _struct(("submission_id", L), ("teacher_name", S), ("dataset_name", S),
                                  ("row_index", L), ("problem", S), ("student_answer", S), ("correct_answer", S),
                                  ("generated_feedback", S), *[(r, I) for r in RATINGS],
                                  ("teacher_comments", S), ("timestamp", T)),
    "annotations": _struct(("id", L), ("teacher_name", S), ("dataset_name", S), ("row_index", L), ("problem", S),
                           ("student_answer", S), ("correct_answer", S), ("generated_feedback", S),
                           *[(r, I) for r in RATINGS], ("teacher_comments", S), ("timestamp", T),
                           ("created_at", T)),
    "assignments": _struct(("teacher_name", S), ("dataset_name", S), ("assigned_at", T)),
}

ANNOTATION_COLUMNS = [f.name for f in TABLES["annotations"].fields]
SUBMISSION_COLUMNS = [f.name for f in TABLES["rating_submissions"].fields]
