"""Reference SQL (DuckDB dialect) for the activity jobs over ``activity_messages``."""

# Valid activity messages: JSON objects; integer fields accept quoted digits.
VALID_ACTIVITY_CTE = r"""
activity_json AS (
  SELECT msg_offset, CASE WHEN regexp_matches(value, '^[ \t\r\n]*\{') AND json_valid(value) THEN value END AS j
  FROM activity_messages),
activity_text AS (
  SELECT msg_offset, json_extract_string(j, '$.user_id') AS u, json_extract_string(j, '$.item_id') AS i,
         json_extract_string(j, '$.behavior') AS behavior, json_extract_string(j, '$.temperature') AS t,
         json_extract_string(j, '$.app_time') AS a
  FROM activity_json WHERE j IS NOT NULL),
activity AS (
  SELECT msg_offset,
         CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(i, '[+-]?[0-9]+') THEN TRY_CAST(i AS BIGINT) END AS item_id,
         behavior,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS temperature,
         CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS app_time
  FROM activity_text),
activity_timed AS (
  SELECT *, (app_time - ((app_time % 1000) + 1000) % 1000) // 1000 AS ts_s FROM activity),
kept AS (
  SELECT user_id, temperature, ts_s - ((ts_s % 5) + 5) % 5 AS ws FROM (
    SELECT *, max(ts_s) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5 AS wm
    FROM activity_timed)
  WHERE ts_s IS NOT NULL AND (wm IS NULL OR ts_s - ((ts_s % 5) + 5) % 5 + 5 > wm))
"""

ACTIVITY_STREAM_SELECT_SQL = f"""
WITH {VALID_ACTIVITY_CTE}
SELECT msg_offset, user_id, item_id, behavior, temperature, app_time, make_timestamp(ts_s * 1000000) AS ts
FROM activity_timed
"""

ACTIVITY_TIME_USER_VIEW_SQL = f"""
WITH {VALID_ACTIVITY_CTE}
SELECT msg_offset, make_timestamp(app_time * 1000) AS app_time, user_id FROM activity
"""

ACTIVITY_USER_WINDOW_SUM_SQL = f"""
WITH {VALID_ACTIVITY_CTE}
SELECT user_id, make_timestamp(ws * 1000000) AS window_start, sum(user_id) AS user_sum FROM kept GROUP BY 1, 2
"""

ACTIVITY_UDF_LABEL_SQL = f"""
WITH {VALID_ACTIVITY_CTE}
SELECT user_id, make_timestamp(ws * 1000000) AS window_start, sum(user_id) AS user_sum,
       coalesce(CAST(user_id AS VARCHAR), 'null') || '转换' AS label
FROM kept GROUP BY 1, 2
"""

ACTIVITY_UDF_ROWS_SQL = f"""
WITH {VALID_ACTIVITY_CTE}
SELECT user_id, make_timestamp(ws * 1000000) AS window_start, s
FROM (SELECT DISTINCT user_id, ws FROM kept), (VALUES ('这是第一行'), ('这是第二行')) v(s)
"""

ACTIVITY_UDF_SUM_SQL = f"""
WITH {VALID_ACTIVITY_CTE}
SELECT user_id, make_timestamp(ws * 1000000) AS window_start, sum(user_id) AS user_sum,
       CAST(sum(user_id) AS DOUBLE) AS agg_sum
FROM kept GROUP BY 1, 2
"""

TOP2_TEMPERATURES_SQL = f"""
WITH {VALID_ACTIVITY_CTE}
SELECT user_id, make_timestamp(ws * 1000000) AS window_start, CAST(rn AS INTEGER) AS rank, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, ws ORDER BY temperature DESC) AS rn
  FROM kept WHERE temperature IS NOT NULL)
WHERE rn <= 2
"""

ACTIVITY_BAD_MESSAGES_SQL = f"""
WITH {VALID_ACTIVITY_CTE}
SELECT msg_offset, value FROM activity_messages WHERE msg_offset NOT IN (SELECT msg_offset FROM activity)
"""
