"""Reference SQL (DuckDB dialect) for the order jobs over ``order_messages``."""

# Orders: JSON when the first non-space character is '{' (quoted digits
# count as numbers, absent rowtime is the arrival time); otherwise
# user@product@amount split on '@' with trailing empty fields dropped.
VALID_ORDERS_CTE = r"""
order_raw AS (
  SELECT msg_offset, arrival_ms, value, regexp_matches(value, '^ *\{') AS is_json,
         CASE WHEN regexp_matches(value, '^ *\{') AND json_valid(value) THEN value END AS j,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '@+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '@+$', ''), '@') END AS f
  FROM order_messages),
order_text AS (
  SELECT msg_offset, arrival_ms, is_json,
         CASE WHEN is_json THEN json_extract_string(j, '$.user') WHEN len(f) >= 3 THEN f[1] END AS u,
         CASE WHEN is_json THEN json_extract_string(j, '$.product') WHEN len(f) >= 3 THEN f[2] END AS product,
         CASE WHEN is_json THEN json_extract_string(j, '$.amount') WHEN len(f) >= 3 THEN f[3] END AS a,
         CASE WHEN is_json THEN json_extract_string(j, '$.rowtime') END AS r
  FROM order_raw),
valid_orders AS (
  SELECT msg_offset, CAST(u AS INTEGER) AS "user", product, CAST(a AS INTEGER) AS amount,
         coalesce(CASE WHEN regexp_full_match(r, '[+-]?[0-9]+') THEN TRY_CAST(r AS BIGINT) END, arrival_ms) AS rowtime
  FROM order_text
  WHERE regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS INTEGER) IS NOT NULL
    AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS INTEGER) IS NOT NULL
    AND product IS NOT NULL),
watermarked_orders AS (
  SELECT *, max(rowtime) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM valid_orders)
"""

ORDER_INGEST_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT msg_offset, "user", product, amount, rowtime FROM valid_orders
"""

ORDER_TUMBLING_SUMS_SQL = f"""
WITH {VALID_ORDERS_CTE},
x AS (SELECT "user", product, amount, rowtime - ((rowtime % 2000) + 2000) % 2000 AS ws, seen - 2000 AS wm
      FROM watermarked_orders)
SELECT "user", product, make_timestamp(ws * 1000) AS window_start, sum(amount) AS amount_sum
FROM x WHERE wm IS NULL OR ws + 2000 > wm GROUP BY 1, 2, 3
"""

ORDER_HOPPING_SUMS_SQL = f"""
WITH {VALID_ORDERS_CTE},
x AS (SELECT "user", product, amount, rowtime - ((rowtime % 5000) + 5000) % 5000 - i * 5000 AS ws,
             seen - 2000 AS wm
      FROM watermarked_orders, range(2) r(i))
SELECT "user", product, make_timestamp(ws * 1000) AS window_start, sum(amount) AS amount_sum
FROM x WHERE wm IS NULL OR ws + 10000 > wm GROUP BY 1, 2, 3
"""

ORDER_SESSION_SUMS_SQL = f"""
WITH {VALID_ORDERS_CTE},
o AS (SELECT *, rowtime - lag(rowtime) OVER (PARTITION BY "user", product ORDER BY rowtime) AS gap
      FROM valid_orders),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 12000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY "user", product ORDER BY rowtime RANGE UNBOUNDED PRECEDING) AS sid FROM o)
SELECT "user", product, make_timestamp(min(rowtime) * 1000) AS session_start,
       make_timestamp((max(rowtime) + 12000) * 1000) AS session_end, sum(amount) AS amount_sum
FROM s GROUP BY "user", product, sid
"""

LATE_ORDER_ROWS_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT msg_offset, rowtime, seen - 3500 AS watermark, seen - 3500 - rowtime AS lag_ms
FROM watermarked_orders WHERE rowtime < seen - 3500
"""

ORDER_PRODUCT_TOTALS_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT product, count(*) AS orders, sum(amount) AS amount_sum FROM valid_orders GROUP BY product
"""

ORDER_BAD_MESSAGES_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT msg_offset, value FROM order_messages WHERE msg_offset NOT IN (SELECT msg_offset FROM valid_orders)
"""
