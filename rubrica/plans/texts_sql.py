"""Reference SQL (DuckDB dialect) for the text jobs whose result SQL can state."""

DETECT_MATH = r"""
SELECT row_id,
       CASE WHEN regexp_matches(Generated_Feedback,
                                '\$|\\\(|\\\)|\\\[|\\\]|\\(frac|times|div|ldots)([^\p{L}\p{N}_]|$)')
            THEN 'latex' ELSE 'plain' END AS math_mode
FROM feedback_items"""
