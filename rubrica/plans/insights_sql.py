"""Reference SQL (DuckDB dialect) stating what the reporting jobs return."""

from __future__ import annotations

from rubrica.plans.ratings_sql import CHECKED_CTE, RATING_COLS
from rubrica.plans.review_sql import CATALOG_CTE, ITEMS_CTE, strip_sql

LONG_CTE = """
long AS (SELECT * FROM annotations UNPIVOT INCLUDE NULLS (value FOR criterion IN
         (relevancy, accuracy, motivation, demotivation, guidance, tone_style))),
rated AS (SELECT * FROM long WHERE value IS NOT NULL)"""

MODEL_RATING_SUMMARY = f"""WITH {LONG_CTE},
best(criterion, best) AS (VALUES ('relevancy', 4), ('accuracy', 1), ('motivation', 3), ('demotivation', 1),
                                 ('guidance', 3), ('tone_style', 4))
SELECT l.dataset_name, l.criterion, count(value) AS ratings, avg(value) AS mean,
       CASE WHEN count(value) > 0 THEN count(value) FILTER (WHERE value = b.best) / count(value) END AS best_share,
       count(DISTINCT teacher_name) FILTER (WHERE value IS NOT NULL) AS teachers
FROM long l JOIN best b ON b.criterion = l.criterion
GROUP BY l.dataset_name, l.criterion"""

FEEDBACK_TYPE_RATING_SUMMARY = f"""WITH {ITEMS_CTE},
first_items AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_name, item_id ORDER BY source_row) AS rk
  FROM items WHERE item_id IS NOT NULL) WHERE rk = 1),
typed AS (SELECT dataset_name, item_id, coalesce(
  nullif({strip_sql('Final_Feedback_Type')}, ''),
  nullif({strip_sql(f"regexp_extract({strip_sql('Generated_Feedback')}, '^\\*\\*([^\\n]+?)\\*\\*', 1)")}, ''),
  'N/A') AS feedback_type FROM first_items),
ann AS (SELECT a.*, t.feedback_type FROM annotations a
        JOIN typed t ON t.dataset_name = a.dataset_name AND t.item_id = CAST(a.row_index AS VARCHAR)),
long AS (SELECT * FROM ann UNPIVOT INCLUDE NULLS (value FOR criterion IN
         (relevancy, accuracy, motivation, demotivation, guidance, tone_style)))
SELECT dataset_name, feedback_type, criterion, count(value) AS ratings, avg(value) AS mean
FROM long GROUP BY dataset_name, feedback_type, criterion"""

RATER_AGREEMENT = f"""WITH {LONG_CTE},
pairs AS (
  SELECT a.dataset_name, a.row_index, a.criterion, a.value = b.value AS same, abs(a.value - b.value) <= 1 AS near
  FROM rated a JOIN rated b ON a.dataset_name = b.dataset_name AND a.row_index = b.row_index
   AND a.criterion = b.criterion AND a.teacher_name < b.teacher_name)
SELECT dataset_name, criterion, count(DISTINCT (row_index)) AS items, count(*) AS pairs,
       avg(CAST(same AS DOUBLE)) AS agreement, avg(CAST(near AS DOUBLE)) AS within_one
FROM pairs GROUP BY dataset_name, criterion"""

ITEM_RATING_COVERAGE = """
SELECT dataset_name, row_index, count(DISTINCT teacher_name) AS teachers, min(created_at) AS first_rated,
       max(timestamp) AS last_rated,
       count(*) FILTER (WHERE relevancy IS NOT NULL AND accuracy IS NOT NULL AND motivation IS NOT NULL
                        AND demotivation IS NOT NULL AND guidance IS NOT NULL AND tone_style IS NOT NULL)
         AS complete_ratings
FROM annotations GROUP BY dataset_name, row_index"""

TEACHER_RATING_PROFILE = f"""WITH {LONG_CTE},
gaps AS (
  SELECT a.teacher_name, a.criterion, a.value,
         a.value - (SELECT avg(b.value) FROM rated b WHERE b.dataset_name = a.dataset_name
                      AND b.row_index = a.row_index AND b.criterion = a.criterion
                      AND b.teacher_name <> a.teacher_name) AS gap
  FROM rated a)
SELECT teacher_name, criterion, count(gap) AS items, avg(gap) AS leniency, avg(value) AS own_mean
FROM gaps GROUP BY teacher_name, criterion HAVING count(gap) > 0"""

ITEM_CONSENSUS_RATING = f"""WITH {LONG_CTE},
counts AS (SELECT dataset_name, row_index, criterion, value, count(*) AS n FROM rated GROUP BY ALL),
modes AS (SELECT dataset_name, row_index, criterion, value AS mode FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_name, row_index, criterion ORDER BY n DESC, value) AS rk
  FROM counts) WHERE rk = 1),
stats AS (SELECT dataset_name, row_index, criterion, count(*) AS ratings,
                 list_sort(list(value))[CAST(ceil(count(*) / 2) AS INTEGER)] AS median,
                 count(DISTINCT value) = 1 AS unanimous
          FROM rated GROUP BY dataset_name, row_index, criterion)
SELECT s.dataset_name, s.row_index, s.criterion, s.ratings, CAST(s.median AS INTEGER) AS median,
       CAST(m.mode AS INTEGER) AS mode, s.unanimous
FROM stats s JOIN modes m USING (dataset_name, row_index, criterion)"""

TEACHER_DAILY_ACTIVITY = f"""
WITH saves AS (SELECT DISTINCT * FROM rating_submissions),
cleaned AS (SELECT * REPLACE ({strip_sql('teacher_name')} AS teacher_name) FROM saves)
SELECT teacher_name, CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS saves,
       count(DISTINCT (dataset_name, row_index)) FILTER (WHERE row_index IS NOT NULL) AS items,
       min(timestamp) AS first_save, max(timestamp) AS last_save
FROM cleaned WHERE teacher_name <> '' GROUP BY 1, 2"""

UNMATCHED_LOGS = """
SELECT log_id, task_id, created_at, CASE WHEN task_id IS NULL THEN 'null_task' ELSE 'unknown_task' END AS reason
FROM student_logs l WHERE task_id IS NULL OR NOT EXISTS (SELECT 1 FROM tasks t WHERE t.task_id = l.task_id)"""

STUDENT_ATTEMPT_SUMMARY = f"""
WITH base AS (
  SELECT student_id, count(*) AS attempts, count(DISTINCT task_id) AS tasks, avg(error_count) AS mean_errors,
         min(created_at) AS first_attempt, max(created_at) AS last_attempt
  FROM student_logs GROUP BY student_id),
types AS (
  SELECT student_id, t, count(*) AS n FROM (
    SELECT student_id, {strip_sql('feedback_type')} AS t FROM student_logs) WHERE t <> '' GROUP BY 1, 2),
top AS (SELECT student_id, t AS top_feedback_type FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY n DESC, t) AS rk FROM types) WHERE rk = 1)
SELECT b.*, top.top_feedback_type FROM base b LEFT JOIN top USING (student_id)"""

RATING_DRIFT = f"""WITH {LONG_CTE}
SELECT teacher_name, criterion, CAST(date_trunc('week', CAST(timezone('UTC', timestamp) AS DATE)) AS DATE) AS week,
       count(*) AS ratings, avg(value) AS mean
FROM rated GROUP BY 1, 2, 3"""


COMPARE_MODELS_WITHIN_TEACHERS = f"""WITH {LONG_CTE},
means AS (SELECT teacher_name, dataset_name, criterion, sum(value)::bigint AS s, count(*) AS n FROM rated GROUP BY ALL),
pairs AS (
  SELECT a.dataset_name AS dataset_a, b.dataset_name AS dataset_b, a.criterion, a.s / a.n AS mean_a, b.s / b.n AS mean_b,
         sign(a.s * b.n - b.s * a.n) * CASE WHEN a.criterion = 'demotivation' THEN -1 ELSE 1 END AS lead
  FROM means a JOIN means b ON a.teacher_name = b.teacher_name AND a.criterion = b.criterion AND a.dataset_name < b.dataset_name),
counted AS (
  SELECT dataset_a, dataset_b, criterion, count(*) AS teachers, avg(mean_a) AS mean_a, avg(mean_b) AS mean_b,
         count(*) FILTER (WHERE lead > 0) AS prefer_a, count(*) FILTER (WHERE lead < 0) AS prefer_b
  FROM pairs GROUP BY ALL)
SELECT *, CASE WHEN prefer_a + prefer_b > 0 THEN least(1.0, 2 * list_sum(list_transform(
  range(0, least(prefer_a, prefer_b) + 1),
  lambda i: exp(lgamma(prefer_a + prefer_b + 1) - lgamma(i + 1) - lgamma(prefer_a + prefer_b - i + 1)
                - (prefer_a + prefer_b) * ln(2))))) END AS p_value
FROM counted"""

FEEDBACK_NEXT_ATTEMPT = f"""WITH
typed AS (
  SELECT *, replace(lower(coalesce(
    nullif({strip_sql('feedback_type')}, ''),
    nullif({strip_sql(f"regexp_extract({strip_sql('feedback_given')}, '^\\*\\*([^\\n]+?)\\*\\*', 1)")}, ''), 'N/A')), '-', ' ') AS kind
  FROM student_logs),
followed AS (
  SELECT kind, error_count AS own, task_id IS NOT NULL AND lead(log_id) OVER w IS NOT NULL AS has_next,
         CASE WHEN task_id IS NOT NULL THEN lead(error_count) OVER w END AS later
  FROM typed WINDOW w AS (PARTITION BY student_id, task_id ORDER BY created_at, log_id))
SELECT kind AS feedback_type, count(*) AS attempts, count(*) FILTER (WHERE has_next) AS followed, count(later - own) AS compared,
       count(*) FILTER (WHERE later < own) AS fewer, count(*) FILTER (WHERE later = own) AS equal,
       count(*) FILTER (WHERE later > own) AS more, avg(later - own) AS mean_change
FROM followed GROUP BY kind"""

RATER_SELF_AGREEMENT = f"""WITH {CHECKED_CTE},
versions AS (
  SELECT teacher_name, dataset_name, row_index, timestamp, 1 AS source, submission_id AS arrival, {RATING_COLS} FROM accepted
  UNION ALL
  SELECT teacher_name, dataset_name, row_index, timestamp, 0, id, {RATING_COLS} FROM annotations),
long AS (SELECT * FROM versions UNPIVOT INCLUDE NULLS (value FOR criterion IN ({RATING_COLS}))),
pairs AS (
  SELECT *, lag(value) OVER w AS before, lag(timestamp) OVER w AS earlier
  FROM long WINDOW w AS (PARTITION BY teacher_name, dataset_name, row_index, criterion ORDER BY timestamp, source, arrival))
SELECT teacher_name, criterion, count(*) AS pairs, count(DISTINCT (dataset_name, row_index)) AS items,
       avg((value = before)::int) AS agreement, avg(value - before) AS mean_shift
FROM pairs
WHERE value IS NOT NULL AND before IS NOT NULL AND (timestamp AT TIME ZONE 'UTC')::date <> (earlier AT TIME ZONE 'UTC')::date
GROUP BY teacher_name, criterion"""


def _wordings(field: str) -> str:
    return ", ".join(f"count(DISTINCT nullif({field}, 'nan')){where} AS {field}_{name}" for name, where in
                     [("exported", " FILTER (WHERE exported)"), ("saved", " FILTER (WHERE NOT exported)"), ("total", "")])


ITEM_TEXT_CHANGES = f"""WITH {ITEMS_CTE},
texts AS (
  SELECT dataset_name, item_id, true AS exported, Soal AS problem, Generated_Feedback AS feedback FROM items WHERE item_id IS NOT NULL
  UNION ALL
  SELECT dataset_name, row_index::varchar, false, problem, generated_feedback FROM annotations WHERE row_index IS NOT NULL
  UNION ALL
  SELECT dataset_name, row_index::varchar, false, problem, generated_feedback FROM rating_submissions WHERE row_index IS NOT NULL)
SELECT dataset_name, item_id, {_wordings('problem')}, {_wordings('feedback')}
FROM texts GROUP BY dataset_name, item_id"""

ESTIMATE_FULL_DATASET_RATINGS = f"""WITH {CATALOG_CTE},
strata AS (SELECT dataset_name, Final_Feedback_Type AS type, count(*) AS size FROM items WHERE Final_Feedback_Type IS NOT NULL GROUP BY ALL),
sampled AS (SELECT dataset_name, item_id, arg_min(Final_Feedback_Type, source_row) AS type FROM catalog WHERE item_id IS NOT NULL GROUP BY ALL),
long AS (SELECT * FROM annotations UNPIVOT (value FOR criterion IN ({RATING_COLS}))),
scored AS (
  SELECT dataset_name, type, criterion, item_id, avg(value) AS score
  FROM long l JOIN sampled s USING (dataset_name) WHERE l.row_index::varchar = s.item_id GROUP BY ALL),
means AS (SELECT dataset_name, type, criterion, count(*) AS n, avg(score) AS score FROM scored GROUP BY ALL)
SELECT dataset_name, criterion, sum(n)::bigint AS items, sum(size * score) / sum(size) AS estimate,
       sum(size) / (SELECT sum(size) FROM strata a WHERE a.dataset_name = means.dataset_name) AS covered
FROM means JOIN strata USING (dataset_name, type) GROUP BY dataset_name, criterion"""

MARK_BULK_RATINGS = f"""WITH {CHECKED_CTE},
flagged AS (
  SELECT *, ({RATING_COLS}, teacher_comments) IS DISTINCT FROM lag(({RATING_COLS}, teacher_comments)) OVER w AS starts
  FROM accepted WINDOW w AS (PARTITION BY teacher_name, dataset_name ORDER BY submission_id)),
runs AS (
  SELECT *, max(CASE WHEN starts THEN submission_id END) OVER (PARTITION BY teacher_name, dataset_name ORDER BY submission_id) AS run_start
  FROM flagged),
spans AS (
  SELECT run_start, count(DISTINCT row_index) AS run_items, (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS run_seconds
  FROM runs GROUP BY run_start)
SELECT submission_id, teacher_name, dataset_name, row_index, run_start, run_items, run_seconds FROM runs JOIN spans USING (run_start)"""

FEEDBACK_WORD_RATINGS = f"""WITH
texts AS (
  SELECT id, list_distinct(list_transform(regexp_extract_all(generated_feedback, '\\p{{L}}+'), lambda w: lower(w))) AS words, {RATING_COLS}
  FROM annotations WHERE generated_feedback <> 'nan'),
long AS (SELECT * FROM texts UNPIVOT (value FOR criterion IN ({RATING_COLS}))),
totals AS (SELECT criterion, count(*) AS n, sum(value) AS total FROM long GROUP BY criterion),
held AS (SELECT word, criterion, count(*) AS n, sum(value) AS total FROM (SELECT unnest(words) AS word, criterion, value FROM long) GROUP BY ALL)
SELECT word, criterion, h.n AS ratings, h.total / h.n AS mean, t.n - h.n AS other_ratings,
       CASE WHEN t.n > h.n THEN (t.total - h.total) / (t.n - h.n) END AS other_mean
FROM held h JOIN totals t USING (criterion)"""
