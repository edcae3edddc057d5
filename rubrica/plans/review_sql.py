"""Reference SQL (DuckDB dialect) stating what the review jobs return.

Each constant is one self-contained statement over the input tables registered
as views under their own names. The tests run it in DuckDB and compare it with
the Spark job of the same name.
"""

from __future__ import annotations

WS = (r"\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")


def strip_sql(e: str) -> str:
    """SQL that removes surrounding white space (Unicode spaces included)."""
    return rf"regexp_replace({e}, '\A[{WS}]+|[{WS}]+\z', '', 'g')"


def canonical_id_sql(e: str) -> str:
    """SQL for the canonical text form of an item id."""
    s = f"nullif({strip_sql(e)}, '')"
    plain = r"'^([+-]?)0*([0-9]+?)(?:\.0*)?$'"
    number = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
    mag = f"regexp_extract({s}, {plain}, 2)"
    dec = f"try_cast({s} AS DECIMAL(38,18))"
    return (f"(CASE WHEN {s} IS NULL THEN NULL "
            f"WHEN regexp_matches({s}, {plain}) THEN "
            f"(CASE WHEN regexp_extract({s}, {plain}, 1) = '-' AND {mag} <> '0' THEN '-' || {mag} ELSE {mag} END) "
            f"WHEN regexp_matches({s}, {number}) AND {dec} = floor({dec}) "
            f"THEN CAST(CAST({dec} AS DECIMAL(38,0)) AS VARCHAR) ELSE {s} END)")


def id_order_sql(e: str) -> str:
    """ORDER BY terms: integer ids numerically (any length), then the rest by code point."""
    is_int = f"regexp_matches({e}, '^-?[0-9]+$')"
    neg = f"({is_int} AND starts_with({e}, '-'))"
    pos = f"({is_int} AND NOT starts_with({e}, '-'))"
    mag = f"regexp_replace({e}, '^-?0*', '')"
    return (f"CASE WHEN {is_int} THEN 0 ELSE 1 END, CASE WHEN {neg} THEN 0 WHEN {pos} THEN 1 END NULLS LAST, "
            f"CASE WHEN {neg} THEN -length({mag}) WHEN {pos} THEN length({mag}) END NULLS LAST, "
            f"CASE WHEN {neg} THEN {mag} END DESC NULLS LAST, CASE WHEN {pos} THEN {mag} END NULLS LAST, "
            f"CASE WHEN NOT {is_int} THEN {e} END NULLS LAST")


ITEM_COLS = ('"No", Soal, Jawaban, Jawaban_Salah, SPK, SAL, Final_Feedback_Type, Generated_Feedback, '
             'dict_generated_feedback')

LOG_ITEMS_CTE = f"""
joined AS (
  SELECT l.*, t.solution FROM student_logs l
  LEFT JOIN (SELECT task_id, solution FROM tasks) t ON l.task_id IS NOT DISTINCT FROM t.task_id),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY log_id, solution NULLS FIRST) AS item_number FROM joined),
log_items AS (
  SELECT item_number, CAST(item_number AS VARCHAR) AS "No", question AS Soal, solution AS Jawaban,
         student_answer AS Jawaban_Salah,
         coalesce(CASE WHEN achievement_level_assessed IS NULL OR achievement_level_assessed = ''
                       THEN task_level ELSE achievement_level_assessed END, 'N/A') AS SPK,
         coalesce(CAST(error_count AS VARCHAR), 'N/A') AS SAL, feedback_type AS Final_Feedback_Type,
         feedback_given AS Generated_Feedback, CAST(NULL AS VARCHAR) AS dict_generated_feedback
  FROM numbered)"""

ITEMS_CTE = LOG_ITEMS_CTE + f""",
all_items AS (
  SELECT dataset_name, row_id AS source_row, {ITEM_COLS} FROM feedback_items
  UNION ALL
  SELECT 'Student Raw', item_number, {ITEM_COLS} FROM log_items),
items AS (SELECT *, {canonical_id_sql('"No"')} AS item_id FROM all_items)"""

CATALOG_CTE = ITEMS_CTE + """,
catalog AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_name, Final_Feedback_Type
                                 ORDER BY md5('42:' || CAST(source_row AS VARCHAR)), source_row) AS rk
    FROM items WHERE Final_Feedback_Type IS NOT NULL) WHERE rk <= 10),
ids AS (SELECT DISTINCT dataset_name, item_id FROM catalog WHERE item_id IS NOT NULL),
pairs AS (SELECT DISTINCT teacher_name, dataset_name FROM assignments),
rated AS (SELECT DISTINCT teacher_name, dataset_name, CAST(row_index AS VARCHAR) AS item_id FROM annotations),
status AS (
  SELECT p.teacher_name, p.dataset_name, i.item_id, (r.item_id IS NOT NULL) AS done
  FROM pairs p JOIN ids i ON p.dataset_name = i.dataset_name
  LEFT JOIN rated r ON r.teacher_name = p.teacher_name AND r.dataset_name = p.dataset_name
                   AND r.item_id = i.item_id),
queue AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY teacher_name, dataset_name
                                    ORDER BY done DESC, ORDER_KEYS) AS INTEGER) AS position FROM status),
neighbors AS (
  SELECT *, lag(item_id) OVER w AS prev_item_id,
         coalesce(lead(item_id) OVER w, first_value(item_id) OVER w) AS next_item_id
  FROM queue WINDOW w AS (PARTITION BY teacher_name, dataset_name ORDER BY position
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
progress AS (
  SELECT p.teacher_name, p.dataset_name, coalesce(d.annotated, 0) AS annotated, coalesce(s.total, 0) AS total,
         coalesce(s.n_ids, 0) - coalesce(d.annotated, 0) AS remaining,
         CASE WHEN coalesce(s.total, 0) = 0 THEN 0.0
              ELSE least(greatest(coalesce(d.annotated, 0) / s.total, 0.0), 1.0) END AS ratio,
         coalesce(s.n_ids, 0) - coalesce(d.annotated, 0) = 0 AS done
  FROM pairs p
  LEFT JOIN (SELECT dataset_name, count(*) AS total, count(DISTINCT item_id) AS n_ids
             FROM catalog GROUP BY dataset_name) s ON s.dataset_name = p.dataset_name
  LEFT JOIN (SELECT teacher_name, dataset_name, count(*) AS annotated FROM status WHERE done
             GROUP BY teacher_name, dataset_name) d
         ON d.teacher_name = p.teacher_name AND d.dataset_name = p.dataset_name)""".replace(
    "ORDER_KEYS", id_order_sql("item_id"))


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


CANONICALIZE_IDS = f'SELECT row_id, "No", {canonical_id_sql(chr(34) + "No" + chr(34))} AS item_id FROM feedback_items'

ASSIGN_ITEM_NUMBERS = """
SELECT row_id, dataset_name, row_number() OVER (PARTITION BY dataset_name ORDER BY row_id) - 1 AS position,
       row_number() OVER (PARTITION BY dataset_name ORDER BY row_id) AS item_number
FROM feedback_items"""

JOIN_LOGS_TASKS = """
SELECT l.*, t.solution FROM student_logs l
LEFT JOIN (SELECT task_id, solution FROM tasks) t ON l.task_id IS NOT DISTINCT FROM t.task_id"""

BUILD_ITEMS_FROM_LOGS = _with(LOG_ITEMS_CTE, f"SELECT {ITEM_COLS} FROM log_items")

BUILD_REVIEW_CATALOG = _with(CATALOG_CTE, f"SELECT dataset_name, source_row, item_id, {ITEM_COLS} FROM catalog")

STRATIFIED_SAMPLE = """
SELECT row_id, dataset_name, Final_Feedback_Type, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_name, Final_Feedback_Type
                               ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS rk
  FROM feedback_items WHERE Final_Feedback_Type IS NOT NULL) WHERE rk <= 10"""

INFER_FEEDBACK_TYPE = f"""
SELECT row_id, coalesce(
  nullif({strip_sql('Final_Feedback_Type')}, ''),
  nullif({strip_sql(f"regexp_extract({strip_sql('Generated_Feedback')}, '^\\*\\*([^\\n]+?)\\*\\*', 1)")}, ''),
  'N/A') AS feedback_type
FROM feedback_items"""

DISTINCT_ITEM_IDS = _with(ITEMS_CTE, """
SELECT dataset_name, item_id, count(*) AS rows FROM items WHERE item_id IS NOT NULL GROUP BY dataset_name, item_id""")

DUPLICATE_ITEM_IDS = f"""
WITH x AS (SELECT *, {canonical_id_sql('"No"')} AS item_id FROM feedback_items)
SELECT dataset_name, item_id, count(*) AS rows,
       count(DISTINCT (Soal, Jawaban, Jawaban_Salah, SPK, SAL, Final_Feedback_Type, Generated_Feedback,
                       dict_generated_feedback)) AS variants,
       min(row_id) AS first_row_id
FROM x WHERE item_id IS NOT NULL GROUP BY dataset_name, item_id HAVING count(*) >= 2"""

LOOKUP_ITEMS = _with(ITEMS_CTE, """
SELECT dataset_name, item_id, source_row, Soal, Jawaban, Jawaban_Salah, SPK, SAL, Final_Feedback_Type,
       Generated_Feedback
FROM (
  SELECT i.*, row_number() OVER (PARTITION BY i.dataset_name, i.item_id ORDER BY i.source_row) AS rk
  FROM items i
  JOIN (SELECT DISTINCT dataset_name, CAST(row_index AS VARCHAR) AS item_id FROM annotations) r
    ON r.dataset_name = i.dataset_name AND r.item_id = i.item_id)
WHERE rk = 1""")

ANNOTATED_IDS = """
SELECT DISTINCT teacher_name, dataset_name, CAST(row_index AS VARCHAR) AS item_id FROM annotations"""

COMPLETED_ITEMS = _with(CATALOG_CTE, """
SELECT DISTINCT r.teacher_name, r.dataset_name, r.item_id FROM rated r
JOIN ids i ON i.dataset_name = r.dataset_name AND i.item_id = r.item_id""")

PENDING_ITEMS = _with(CATALOG_CTE, "SELECT teacher_name, dataset_name, item_id FROM status WHERE NOT done")

ATTACH_ANNOTATIONS = _with(CATALOG_CTE, """
SELECT s.teacher_name, s.dataset_name, s.item_id, a.id IS NOT NULL AS annotated, a.relevancy, a.accuracy,
       a.motivation, a.demotivation, a.guidance, a.tone_style, a.teacher_comments
FROM status s LEFT JOIN annotations a
  ON a.teacher_name = s.teacher_name AND a.dataset_name = s.dataset_name
 AND CAST(a.row_index AS VARCHAR) = s.item_id""")

WORK_QUEUE = _with(CATALOG_CTE, "SELECT teacher_name, dataset_name, item_id, done, position FROM queue")

QUEUE_NEIGHBORS = _with(CATALOG_CTE,
                        "SELECT teacher_name, dataset_name, item_id, prev_item_id, next_item_id FROM neighbors")

OPEN_REVIEW_SESSIONS = _with(CATALOG_CTE, """
SELECT teacher_name, dataset_name, item_id, position, CASE WHEN done THEN 'Annotated' ELSE 'Pending' END AS status,
       position = 1 AS is_start, prev_item_id, next_item_id FROM neighbors""")

ANNOTATION_PROGRESS = _with(CATALOG_CTE, "SELECT * FROM progress")

PENDING_WORKLOAD_BALANCE = _with(CATALOG_CTE, """
SELECT dataset_name, count(*) AS teachers, sum(remaining) AS remaining_total,
       count(*) FILTER (WHERE done) AS done_teachers, max(remaining) AS max_remaining, avg(ratio) AS mean_ratio
FROM progress GROUP BY dataset_name""")

TYPE_DISTRIBUTION = _with(CATALOG_CTE, """
SELECT dataset_name, feedback_type, items,
       CAST(row_number() OVER (PARTITION BY dataset_name ORDER BY items DESC, feedback_type) AS INTEGER) AS rank
FROM (SELECT dataset_name, coalesce(Final_Feedback_Type, 'Unknown') AS feedback_type, count(*) AS items
      FROM catalog GROUP BY 1, 2)""")

SORT_ITEM_IDS = _with(CATALOG_CTE, f"""
SELECT dataset_name, item_id,
       row_number() OVER (PARTITION BY dataset_name ORDER BY {id_order_sql('item_id')}) AS sort_position
FROM ids""")

ORPHAN_ANNOTATIONS = _with(CATALOG_CTE, """
SELECT a.id, a.teacher_name, a.dataset_name, a.row_index,
       EXISTS (SELECT 1 FROM items i WHERE i.dataset_name = a.dataset_name
                                       AND i.item_id = CAST(a.row_index AS VARCHAR)) AS in_dataset
FROM annotations a
WHERE NOT EXISTS (SELECT 1 FROM ids i WHERE i.dataset_name = a.dataset_name
                                        AND i.item_id = CAST(a.row_index AS VARCHAR))""")

RESOLVE_COLUMNS = r"""
WITH cols AS (
  SELECT table_name, column_name AS header, CAST(ordinal_position AS INTEGER) AS position,
         trim(regexp_replace(regexp_replace(lower(trim(column_name)), '[^a-z0-9]+', '_', 'g'), '_+', '_', 'g'), '_')
           AS normalized
  FROM information_schema.columns WHERE table_name IN ('feedback_items', 'student_logs', 'tasks')),
named AS (
  SELECT *, position = max(position) OVER (PARTITION BY table_name, normalized) AS is_last,
         min(position) OVER (PARTITION BY table_name, normalized) AS first_position
  FROM cols),
ranked AS (
  SELECT *, CASE normalized WHEN 'final_feedback_type' THEN 1 WHEN 'feedback_type' THEN 2
                            WHEN 'jenis_feedback' THEN 3 WHEN 'feedbacktype' THEN 4 WHEN 'type_feedback' THEN 5
                            ELSE CASE WHEN normalized LIKE '%feedback%' AND normalized LIKE '%type%' THEN 6 END
            END AS preference
  FROM named WHERE is_last),
chosen AS (
  SELECT table_name, arg_min(header, preference * 100000 + first_position) AS header
  FROM ranked WHERE preference IS NOT NULL GROUP BY table_name)
SELECT c.table_name, c.header, c.position, c.normalized, ch.header IS NOT NULL AS is_type_column
FROM cols c LEFT JOIN chosen ch ON ch.table_name = c.table_name AND ch.header = c.header"""
