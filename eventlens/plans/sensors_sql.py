"""Reference SQL (DuckDB dialect) for the sensor jobs over ``sensor_lines``."""

# Rule for readings: split per channel (file ' ', csv ',', tagged '@'),
# trailing empty fields dropped; numeric fields must be plain numbers.
VALID_READINGS_CTE = r"""
sensor_delims AS (
  SELECT line_no, channel, arrival_ms, line,
         CASE channel WHEN 'file' THEN ' ' WHEN 'csv' THEN ',' WHEN 'tagged' THEN '@' END AS d
  FROM sensor_lines),
sensor_split AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN regexp_replace(line, d || '+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, d || '+$', ''), d) END AS f
  FROM sensor_delims WHERE d IS NOT NULL),
sensor_parsed AS (
  SELECT line_no, channel, arrival_ms, line, f,
         CASE WHEN channel <> 'tagged' THEN f[1]
              WHEN regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL THEN f[1] END AS id,
         CASE WHEN channel <> 'tagged' AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END
           AS "timestamp",
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS temperature,
         f[3] AS temperature_text
  FROM sensor_split),
valid_readings AS (
  SELECT * FROM sensor_parsed
  WHERE len(f) >= 3 AND id IS NOT NULL AND temperature IS NOT NULL
    AND (channel = 'tagged' OR "timestamp" IS NOT NULL))
"""

# csv lines whose first ','-separated field is a base-10 INT.
LEADING_INTS_CTE = r"""
leading_ints AS (
  SELECT line_no, arrival_ms, CAST(string_split(line, ',')[1] AS INTEGER) AS lead
  FROM sensor_lines
  WHERE channel = 'csv' AND regexp_full_match(string_split(line, ',')[1], '[+-]?[0-9]+')
    AND TRY_CAST(string_split(line, ',')[1] AS INTEGER) IS NOT NULL)
"""

SENSOR_INGEST_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT line_no, channel, id, "timestamp", temperature, arrival_ms FROM valid_readings
"""

SENSOR_UNION_ALL_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT line_no, channel, id, "timestamp", temperature FROM valid_readings WHERE channel IN ('file', 'csv')
"""

SENSOR_HIGH_LOW_SPLIT_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT line_no, id, "timestamp", temperature, CASE WHEN temperature > 20 THEN 'high' ELSE 'low' END AS tag
FROM valid_readings WHERE channel = 'file'
"""

SENSOR_CO_MAP_MERGE_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT line_no, id FROM valid_readings WHERE channel = 'file'
"""

SENSOR_ROLLING_REDUCE_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT line_no, id,
       first_value("timestamp") OVER (PARTITION BY id ORDER BY line_no)
         + row_number() OVER (PARTITION BY id ORDER BY line_no) - 1 AS "timestamp",
       temperature
FROM valid_readings WHERE channel = 'file'
"""

READING_TUMBLING_COUNTS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT CAST(id AS INTEGER) AS id, make_timestamp((arrival_ms - arrival_ms % 10000) * 1000) AS window_start,
       count(*) AS cnt
FROM valid_readings WHERE channel = 'tagged' GROUP BY 1, 2
"""

READING_COUNTS_BY_ID_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT CAST(id AS INTEGER) AS id, count(*) AS cnt FROM valid_readings WHERE channel = 'tagged' GROUP BY 1
"""

SENSOR_WINDOW_COUNTS_END_SQL = f"""
WITH {VALID_READINGS_CTE},
w AS (
  SELECT id, "timestamp" AS ts,
         max("timestamp") OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM valid_readings WHERE channel = 'csv'),
x AS (SELECT id, ts - ((ts % 10) + 10) % 10 + 10 AS we, wm FROM w)
SELECT id, make_timestamp(we * 1000000) AS window_end, count(*) AS cnt
FROM x WHERE wm IS NULL OR we > wm GROUP BY 1, 2
"""

SENSOR_GLOBAL_WINDOW_SUM_SQL = f"""
WITH {LEADING_INTS_CTE},
x AS (SELECT lead, arrival_ms - arrival_ms % 2000 - i * 2000 AS ws FROM leading_ints, range(5) r(i))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       sum(lead) AS id_sum
FROM x GROUP BY ws
"""

SENSOR_COUNT_WINDOWS_SQL = f"""
WITH {LEADING_INTS_CTE},
n AS (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS ordinal FROM leading_ints)
SELECT ordinal // 100 AS window_no, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       sum(lead) AS id_sum
FROM n GROUP BY 1 HAVING count(*) = 100
"""

SENSOR_TO_TOPIC_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT line_no, id || '-' || CAST(temperature AS VARCHAR) AS value FROM valid_readings WHERE channel = 'file'
"""

SENSOR_LATEST_HASH_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT id, arg_max(temperature_text, line_no) AS temperature FROM valid_readings GROUP BY id
"""

SENSOR_BAD_LINES_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT line_no, channel, line FROM sensor_lines
WHERE line_no NOT IN (SELECT line_no FROM valid_readings)
"""

SENSOR_DAILY_STATS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT id, make_timestamp(("timestamp" - (("timestamp" % 86400) + 86400) % 86400) * 1000000) AS day,
       count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       round(avg(temperature), 6) AS mean_temperature, count(*) FILTER (WHERE temperature > 20) AS high_readings
FROM valid_readings WHERE channel IN ('file', 'csv') GROUP BY 1, 2
"""

SENSOR_HIGH_SPELLS_SQL = f"""
WITH {VALID_READINGS_CTE},
marked AS (
  SELECT id, line_no, "timestamp", temperature,
         sum(CASE WHEN temperature > 20 THEN 0 ELSE 1 END)
           OVER (PARTITION BY id ORDER BY "timestamp", line_no ROWS UNBOUNDED PRECEDING) AS lows
  FROM valid_readings WHERE channel IN ('file', 'csv'))
SELECT id, arg_min(line_no, ("timestamp", line_no)) AS first_line_no, min("timestamp") AS start_ts,
       max("timestamp") AS end_ts, count(*) AS readings, max(temperature) AS max_temperature
FROM marked WHERE temperature > 20 GROUP BY id, lows
"""

SENSOR_SLIDING_COUNT_WINDOWS_SQL = f"""
WITH {LEADING_INTS_CTE},
sums AS (
  SELECT row_number() OVER w AS number, line_no, min(line_no) OVER last100 AS first_line_no,
         count(*) OVER last100 AS lines, sum(lead) OVER last100 AS id_sum
  FROM leading_ints
  WINDOW w AS (ORDER BY line_no), last100 AS (ORDER BY line_no ROWS BETWEEN 99 PRECEDING AND CURRENT ROW))
SELECT number // 20 AS window_no, first_line_no, line_no AS last_line_no, lines, CAST(id_sum AS BIGINT) AS id_sum
FROM sums WHERE number % 20 = 0
"""


SENSOR_ANOMALIES_SQL = f"""
WITH {VALID_READINGS_CTE},
tenths AS (
  SELECT line_no, id, "timestamp", temperature, CAST(CAST(temperature_text AS DECIMAL(18,6)) * 1000000 AS HUGEINT) AS t
  FROM valid_readings WHERE channel IN ('file', 'csv')),
recent AS (
  SELECT *, count(*) OVER last50 AS n, CAST(sum(t) OVER last50 AS HUGEINT) AS s, CAST(sum(t * t) OVER last50 AS HUGEINT) AS q
  FROM tenths
  WINDOW last50 AS (PARTITION BY id ORDER BY "timestamp", line_no ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING))
SELECT line_no, id, "timestamp", temperature, s / 50.0 / 1e6 AS recent_mean, sqrt(50 * q - s * s) / 50.0 / 1e6 AS recent_deviation
FROM recent WHERE n = 50 AND (50 * t - s) * (50 * t - s) > 9 * (50 * q - s * s)
"""
