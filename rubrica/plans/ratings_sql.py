"""Reference SQL (DuckDB dialect) stating what the rating jobs return."""

from __future__ import annotations

from rubrica.plans.review_sql import ITEMS_CTE, strip_sql

RATING_COLS = "relevancy, accuracy, motivation, demotivation, guidance, tone_style"
ANN_COLS = ("id, teacher_name, dataset_name, row_index, problem, student_answer, correct_answer, generated_feedback, "
            f"{RATING_COLS}, teacher_comments, timestamp, created_at")

DEDUPED_CTE = """
deduped AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY submission_id) AS _dup FROM rating_submissions) WHERE _dup = 1)"""

CHECKED_CTE = DEDUPED_CTE + f""",
cleaned AS (
  SELECT * REPLACE ({strip_sql('teacher_name')} AS teacher_name,
                    CASE WHEN teacher_comments IS NULL OR teacher_comments = '' THEN NULL
                         ELSE {strip_sql('teacher_comments')} END AS teacher_comments)
  FROM deduped),
checked AS (
  SELECT *, list_filter([
      CASE WHEN coalesce(teacher_name, '') = '' THEN 'teacher_name' END,
      CASE WHEN dataset_name IS NULL THEN 'dataset_name' END,
      CASE WHEN row_index IS NULL THEN 'row_index' END,
      CASE WHEN relevancy NOT BETWEEN 1 AND 4 THEN 'relevancy' END,
      CASE WHEN accuracy NOT BETWEEN 0 AND 1 THEN 'accuracy' END,
      CASE WHEN motivation NOT BETWEEN 1 AND 3 THEN 'motivation' END,
      CASE WHEN demotivation NOT BETWEEN 1 AND 3 THEN 'demotivation' END,
      CASE WHEN guidance NOT BETWEEN 1 AND 3 THEN 'guidance' END,
      CASE WHEN tone_style NOT BETWEEN 1 AND 4 THEN 'tone_style' END], lambda x: x IS NOT NULL) AS violations
  FROM cleaned),
accepted AS (SELECT * EXCLUDE (violations, _dup) FROM checked WHERE len(violations) = 0)"""


def _merge(batch: str) -> str:
    """Insert-or-replace of ``batch`` (a CTE name) into annotations; new ids = max id + first submission."""
    return f"""
winners AS (
  SELECT teacher_name, dataset_name, row_index,
         arg_max_null(problem, submission_id) AS problem, arg_max_null(student_answer, submission_id) AS student_answer,
         arg_max_null(correct_answer, submission_id) AS correct_answer,
         arg_max_null(generated_feedback, submission_id) AS generated_feedback,
         arg_max_null(relevancy, submission_id) AS relevancy, arg_max_null(accuracy, submission_id) AS accuracy,
         arg_max_null(motivation, submission_id) AS motivation, arg_max_null(demotivation, submission_id) AS demotivation,
         arg_max_null(guidance, submission_id) AS guidance, arg_max_null(tone_style, submission_id) AS tone_style,
         arg_max_null(teacher_comments, submission_id) AS teacher_comments,
         arg_max_null(timestamp, submission_id) AS timestamp,
         arg_min_null(timestamp, submission_id) AS first_ts, min(submission_id) AS first_sub
  FROM {batch} GROUP BY teacher_name, dataset_name, row_index),
base AS (SELECT coalesce(max(id), 0) AS max_id FROM annotations)
SELECT coalesce(a.id, (SELECT max_id FROM base) + w.first_sub) AS id,
       coalesce(a.teacher_name, w.teacher_name) AS teacher_name,
       coalesce(a.dataset_name, w.dataset_name) AS dataset_name,
       coalesce(a.row_index, w.row_index) AS row_index,
       CASE WHEN w.first_sub IS NOT NULL THEN w.problem ELSE a.problem END AS problem,
       CASE WHEN w.first_sub IS NOT NULL THEN w.student_answer ELSE a.student_answer END AS student_answer,
       CASE WHEN w.first_sub IS NOT NULL THEN w.correct_answer ELSE a.correct_answer END AS correct_answer,
       CASE WHEN w.first_sub IS NOT NULL THEN w.generated_feedback ELSE a.generated_feedback END AS generated_feedback,
       CASE WHEN w.first_sub IS NOT NULL THEN w.relevancy ELSE a.relevancy END AS relevancy,
       CASE WHEN w.first_sub IS NOT NULL THEN w.accuracy ELSE a.accuracy END AS accuracy,
       CASE WHEN w.first_sub IS NOT NULL THEN w.motivation ELSE a.motivation END AS motivation,
       CASE WHEN w.first_sub IS NOT NULL THEN w.demotivation ELSE a.demotivation END AS demotivation,
       CASE WHEN w.first_sub IS NOT NULL THEN w.guidance ELSE a.guidance END AS guidance,
       CASE WHEN w.first_sub IS NOT NULL THEN w.tone_style ELSE a.tone_style END AS tone_style,
       CASE WHEN w.first_sub IS NOT NULL THEN w.teacher_comments ELSE a.teacher_comments END AS teacher_comments,
       CASE WHEN w.first_sub IS NOT NULL THEN w.timestamp ELSE a.timestamp END AS timestamp,
       coalesce(a.created_at, w.first_ts) AS created_at
FROM annotations a FULL JOIN winners w
  ON a.teacher_name = w.teacher_name AND a.dataset_name = w.dataset_name AND a.row_index = w.row_index"""


DEDUPE_SUBMISSIONS = "SELECT DISTINCT * FROM rating_submissions"

VALIDATE_ANNOTATIONS = f"""WITH {CHECKED_CTE}
SELECT submission_id, len(violations) = 0 AS accepted, violations FROM checked"""

INGEST_RATING_SUBMISSIONS = f"WITH {CHECKED_CTE},{_merge('accepted')}"

UPSERT_ANNOTATIONS = f"""WITH {DEDUPED_CTE},
batch AS (SELECT * EXCLUDE (_dup) REPLACE ({strip_sql('teacher_name')} AS teacher_name)
          FROM deduped WHERE row_index IS NOT NULL),{_merge('batch')}"""

ANNOTATION_HISTORY = f"""WITH {CHECKED_CTE}
SELECT submission_id, teacher_name, dataset_name, row_index,
       CAST(row_number() OVER w AS INTEGER) AS version, lead(submission_id) OVER w IS NULL AS is_current,
       lead(submission_id) OVER w AS superseded_by, {RATING_COLS}, timestamp
FROM accepted WINDOW w AS (PARTITION BY teacher_name, dataset_name, row_index ORDER BY submission_id)"""

BUILD_ANNOTATION_RECORDS = f"""WITH {CHECKED_CTE}, {ITEMS_CTE},
first_items AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_name, item_id ORDER BY source_row) AS rk
  FROM items WHERE item_id IS NOT NULL) WHERE rk = 1)
SELECT c.submission_id, c.teacher_name, c.dataset_name, c.row_index,
       coalesce(i.Soal, 'nan') AS problem, coalesce(i.Jawaban_Salah, 'nan') AS student_answer,
       coalesce(i.Jawaban, 'nan') AS correct_answer, coalesce(i.Generated_Feedback, 'nan') AS generated_feedback,
       c.relevancy, c.accuracy, c.motivation, c.demotivation, c.guidance, c.tone_style, c.teacher_comments,
       c.timestamp
FROM checked c JOIN first_items i ON i.dataset_name = c.dataset_name AND i.item_id = CAST(c.row_index AS VARCHAR)
WHERE c.row_index IS NOT NULL"""

REJECTED_SUBMISSION_SUMMARY = f"""WITH {CHECKED_CTE},
totals AS (SELECT dataset_name, count(*) AS n FROM checked GROUP BY dataset_name),
counts AS (SELECT dataset_name, violation, count(DISTINCT submission_id) AS saves
           FROM (SELECT dataset_name, submission_id, unnest(violations) AS violation FROM checked)
           GROUP BY dataset_name, violation)
SELECT c.dataset_name, c.violation, c.saves, c.saves / t.n AS share
FROM counts c JOIN totals t ON c.dataset_name IS NOT DISTINCT FROM t.dataset_name"""

STALE_ANNOTATION_SNAPSHOTS = f"""WITH {ITEMS_CTE},
first_items AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_name, item_id ORDER BY source_row) AS rk
  FROM items WHERE item_id IS NOT NULL) WHERE rk = 1),
cmp AS (
  SELECT a.id, a.teacher_name, a.dataset_name, a.row_index, list_filter([
    CASE WHEN a.problem IS DISTINCT FROM coalesce(i.Soal, 'nan') THEN 'problem' END,
    CASE WHEN a.student_answer IS DISTINCT FROM coalesce(i.Jawaban_Salah, 'nan') THEN 'student_answer' END,
    CASE WHEN a.correct_answer IS DISTINCT FROM coalesce(i.Jawaban, 'nan') THEN 'correct_answer' END,
    CASE WHEN a.generated_feedback IS DISTINCT FROM coalesce(i.Generated_Feedback, 'nan')
         THEN 'generated_feedback' END], lambda x: x IS NOT NULL) AS changed
  FROM annotations a JOIN first_items i
    ON i.dataset_name = a.dataset_name AND i.item_id = CAST(a.row_index AS VARCHAR))
SELECT * FROM cmp WHERE len(changed) > 0"""

LABEL_RATINGS = """
WITH spec(criterion, lo, hi, labels) AS (VALUES
  ('relevancy', 1, 4, ['Sangat Rendah', 'Rendah', 'Tinggi', 'Sangat Tinggi']),
  ('accuracy', 0, 1, ['Salah', 'Benar']),
  ('motivation', 1, 3, ['Rendah', 'Sedang', 'Tinggi']),
  ('demotivation', 1, 3, ['Rendah', 'Sedang', 'Tinggi']),
  ('guidance', 1, 3, ['Rendah', 'Sedang', 'Tinggi']),
  ('tone_style', 1, 4, ['Buruk', 'Cukup', 'Baik', 'Sangat Baik'])),
src AS (SELECT id, relevancy, accuracy, motivation, demotivation, guidance, tone_style FROM annotations),
long AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (stored FOR criterion IN
         (relevancy, accuracy, motivation, demotivation, guidance, tone_style)))
SELECT id, l.criterion,
       CAST(CASE WHEN stored BETWEEN lo AND hi THEN stored ELSE lo END AS INTEGER) AS value,
       labels[CASE WHEN stored BETWEEN lo AND hi THEN stored ELSE lo END - lo + 1] AS label,
       NOT coalesce(stored BETWEEN lo AND hi, false) AS was_missing
FROM long l JOIN spec s ON s.criterion = l.criterion"""

EXPORT_ANNOTATIONS = f"""
WITH teacher AS (SELECT teacher_name FROM annotations GROUP BY teacher_name
                 ORDER BY count(*) DESC, teacher_name LIMIT 1)
SELECT row_number() OVER (ORDER BY timestamp DESC, dataset_name, row_index) AS rank, {ANN_COLS}
FROM annotations WHERE teacher_name = (SELECT teacher_name FROM teacher)"""


def _bulk_annotate_sql() -> str:
    from rubrica.plans.review_sql import CATALOG_CTE, id_order_sql
    return f"""WITH {CATALOG_CTE},
target AS (SELECT p.teacher_name, p.dataset_name FROM pairs p
           WHERE EXISTS (SELECT 1 FROM ids i WHERE i.dataset_name = p.dataset_name)
           ORDER BY p.teacher_name, p.dataset_name LIMIT 1),
cur AS (SELECT i.item_id FROM ids i JOIN target t ON i.dataset_name = t.dataset_name
        ORDER BY {id_order_sql('i.item_id')} LIMIT 1),
targets AS (
  SELECT s.teacher_name, s.dataset_name, s.item_id FROM status s
  JOIN target t ON s.teacher_name = t.teacher_name AND s.dataset_name = t.dataset_name WHERE NOT s.done
  UNION
  SELECT t.teacher_name, t.dataset_name, c.item_id FROM target t CROSS JOIN cur c),
texts AS (
  SELECT dataset_name, item_id, arg_min_null(Soal, source_row) AS Soal,
         arg_min_null(Jawaban_Salah, source_row) AS Jawaban_Salah, arg_min_null(Jawaban, source_row) AS Jawaban,
         arg_min_null(Generated_Feedback, source_row) AS Generated_Feedback
  FROM catalog GROUP BY dataset_name, item_id)
SELECT x.teacher_name, x.dataset_name, x.item_id,
       CASE WHEN regexp_matches(x.item_id, '^-?[0-9]+$') THEN try_cast(x.item_id AS BIGINT) END AS row_index,
       coalesce(regexp_matches(x.item_id, '^-?[0-9]+$') AND try_cast(x.item_id AS BIGINT) IS NOT NULL, false)
         AS saved,
       coalesce(tx.Soal, 'nan') AS problem, coalesce(tx.Jawaban_Salah, 'nan') AS student_answer,
       coalesce(tx.Jawaban, 'nan') AS correct_answer, coalesce(tx.Generated_Feedback, 'nan') AS generated_feedback,
       CAST(3 AS INTEGER) AS relevancy, CAST(1 AS INTEGER) AS accuracy, CAST(2 AS INTEGER) AS motivation,
       CAST(1 AS INTEGER) AS demotivation, CAST(2 AS INTEGER) AS guidance, CAST(3 AS INTEGER) AS tone_style,
       CAST(NULL AS VARCHAR) AS teacher_comments, TIMESTAMPTZ '2025-12-31 00:00:00+00' AS timestamp
FROM targets x LEFT JOIN texts tx ON tx.dataset_name = x.dataset_name AND tx.item_id = x.item_id"""


BULK_ANNOTATE = _bulk_annotate_sql()


RELINK_ANNOTATIONS = f"""WITH {ITEMS_CTE},
known AS (
  SELECT DISTINCT dataset_name, try_cast(item_id AS bigint) AS number, coalesce(Soal, 'nan') AS problem,
         coalesce(Jawaban_Salah, 'nan') AS student_answer, coalesce(Generated_Feedback, 'nan') AS generated_feedback
  FROM items WHERE regexp_matches(item_id, '^-?[0-9]+$') AND try_cast(item_id AS bigint) IS NOT NULL),
fitting AS (
  SELECT a.id, count(k.number) AS places, coalesce(bool_or(k.number = a.row_index), false) AS same, min(k.number) AS place
  FROM annotations a LEFT JOIN known k ON a.dataset_name = k.dataset_name AND coalesce(a.problem, 'nan') = k.problem
   AND coalesce(a.student_answer, 'nan') = k.student_answer AND coalesce(a.generated_feedback, 'nan') = k.generated_feedback
  GROUP BY a.id),
found AS (
  SELECT a.id, teacher_name, dataset_name, row_index, timestamp,
         CASE WHEN same THEN 'kept' WHEN places = 1 THEN 'moved' WHEN places > 1 THEN 'ambiguous' ELSE 'lost' END AS status,
         CASE WHEN same THEN row_index WHEN places = 1 THEN place END AS target
  FROM annotations a JOIN fitting f ON f.id = a.id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY teacher_name, dataset_name, target
                               ORDER BY status = 'kept' DESC, timestamp DESC, id DESC) AS place FROM found)
SELECT id, teacher_name, dataset_name, row_index,
       CASE WHEN target IS NOT NULL AND place > 1 THEN 'replaced' ELSE status END AS status,
       CASE WHEN place = 1 THEN target END AS new_row_index
FROM ranked"""
