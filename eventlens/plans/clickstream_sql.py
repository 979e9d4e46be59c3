"""Reference SQL (DuckDB dialect) stating what the clickstream jobs return.

Each constant is a complete query over tables registered under their own
names (``user_behavior``, ``behavior_lines``).  The tests run them next to
the Spark jobs and compare results row by row.  Approximate jobs are
compared against the exact distinct counts with their error bound.
"""

# Valid raw clickstream lines: split on ',', trailing empty fields dropped,
# at least five fields, numeric fields plain base-10 integers.
VALID_BEHAVIOR_LINES_CTE = r"""
behavior_fields AS (
  SELECT line_no, line,
         CASE WHEN line = '' THEN [''] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM behavior_lines),
behavior_checked AS (
  SELECT line_no, line, f,
         coalesce(len(f) >= 5
           AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL, false) AS ok
  FROM behavior_fields),
valid_lines AS (
  SELECT line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
         CAST(f[3] AS INTEGER) AS category_id, f[4] AS behavior, CAST(f[5] AS BIGINT) AS ts
  FROM behavior_checked WHERE ok),
watermarked_lines AS (
  SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM valid_lines)
"""

CATEGORY_TOP2_RANKED_SQL = """
SELECT CAST(rn AS INTEGER) AS rownum, category_id, cnt FROM (
  SELECT category_id, cnt, row_number() OVER (ORDER BY cnt DESC, category_id) AS rn FROM (
    SELECT category_id, count(*) AS cnt FROM user_behavior
    WHERE category_id IS NOT NULL GROUP BY category_id))
WHERE rn <= 2
"""

CATEGORY_EVENT_COUNTS_SQL = """
SELECT category_id, count(category_id) AS cnt FROM user_behavior GROUP BY category_id
"""

ITEM_PAGE_VIEWS_SQL = """
SELECT item_id, count(*) AS views FROM user_behavior WHERE behavior = 'pv' GROUP BY item_id
"""

HOT_ITEMS_HOURLY_SQL = """
WITH c AS (
  SELECT (ts - ((ts % 300) + 300) % 300 - i * 300 + 3600) * 1000 AS window_end_ms, item_id, count(*) AS cnt
  FROM user_behavior, range(12) r(i) WHERE behavior = 'pv' GROUP BY 1, 2)
SELECT window_end_ms, CAST(rn AS INTEGER) AS rownum, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS rn FROM c)
WHERE rn <= 3
"""

HOURLY_UNIQUE_VISITORS_EXACT_SQL = """
SELECT make_timestamp((ts - ((ts % 3600) + 3600) % 3600) * 1000000) AS hour_start,
       count(DISTINCT user_id) AS visitors
FROM user_behavior GROUP BY 1
"""

DAILY_DISTINCT_ITEMS_EXACT_SQL = """
SELECT make_timestamp((ts - ((ts % 86400) + 86400) % 86400) * 1000000) AS day, count(DISTINCT item_id) AS items
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

DUPLICATE_CLICK_ROWS_SQL = """
SELECT user_id, item_id, category_id, behavior, ts, count(*) AS copies
FROM user_behavior GROUP BY ALL HAVING count(*) >= 2
"""

ITEM_BEHAVIOR_DAILY_SQL = """
SELECT item_id, make_timestamp((ts - ((ts % 86400) + 86400) % 86400) * 1000000) AS day,
       count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy
FROM user_behavior GROUP BY 1, 2
"""

USER_CLICK_SESSIONS_SQL = """
WITH o AS (
  SELECT user_id, ts, behavior, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM user_behavior),
s AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 1800) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS views
FROM s GROUP BY user_id, sid
"""

BEHAVIOR_INGEST_SQL = f"""
WITH {VALID_BEHAVIOR_LINES_CTE}
SELECT line_no, user_id, item_id, category_id, behavior, make_timestamp(ts * 1000000) AS ts FROM valid_lines
"""

BEHAVIOR_BAD_LINES_SQL = f"""
WITH {VALID_BEHAVIOR_LINES_CTE}
SELECT line_no, line FROM behavior_checked WHERE NOT ok
"""

LATE_CLICK_LINES_SQL = f"""
WITH {VALID_BEHAVIOR_LINES_CTE}
SELECT line_no, ts, wm AS watermark, wm - ts AS lag_s FROM watermarked_lines WHERE ts < wm
"""

ITEM_HOPPING_COUNTS_SQL = f"""
WITH {VALID_BEHAVIOR_LINES_CTE},
x AS (
  SELECT item_id, ts - ((ts % 15) + 15) % 15 - i * 15 AS ws, wm
  FROM watermarked_lines, range(2) r(i))
SELECT item_id, make_timestamp(ws * 1000000) AS window_start, count(*) AS cnt
FROM x WHERE wm IS NULL OR ws + 30 > wm GROUP BY 1, 2
"""

ITEM_GAPPED_WINDOW_COUNTS_SQL = f"""
WITH {VALID_BEHAVIOR_LINES_CTE},
x AS (
  SELECT item_id, ts - ((ts % 10) + 10) % 10 + 5 AS we, wm
  FROM watermarked_lines WHERE ((ts % 10) + 10) % 10 < 5)
SELECT item_id, we * 1000 AS window_end_ms, count(*) AS cnt
FROM x WHERE wm IS NULL OR we > wm GROUP BY 1, 2
"""

CATEGORY_TOP2_UPSERT_SQL = f"""
WITH {VALID_BEHAVIOR_LINES_CTE},
c AS (SELECT category_id, count(*) AS cnt FROM valid_lines GROUP BY 1)
SELECT category_id, cnt FROM (
  SELECT *, row_number() OVER (ORDER BY cnt DESC, category_id) AS rn FROM c) WHERE rn <= 2
"""

HOURLY_PAGE_VIEWS_SQL = """
SELECT (ts - ((ts % 3600) + 3600) % 3600) * 1000 AS hour_start_ms, count(*) AS views
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

CATEGORY_FUNNEL_SQL = """
WITH u AS (
  SELECT category_id, user_id,
         max(CASE WHEN behavior = 'pv' THEN 1 ELSE 0 END) AS pv,
         max(CASE WHEN behavior = 'cart' THEN 1 ELSE 0 END) AS cart,
         max(CASE WHEN behavior = 'fav' THEN 1 ELSE 0 END) AS fav,
         max(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) AS buy
  FROM user_behavior WHERE category_id IS NOT NULL GROUP BY 1, 2)
SELECT category_id, CAST(sum(pv) AS BIGINT) AS viewers, CAST(sum(cart) AS BIGINT) AS carters,
       CAST(sum(fav) AS BIGINT) AS favourers, CAST(sum(buy) AS BIGINT) AS buyers,
       CASE WHEN sum(pv) > 0 THEN round(sum(pv * buy) / sum(pv), 6) END AS view_to_buy
FROM u GROUP BY 1
"""

ABANDONED_CARTS_SQL = """
SELECT user_id, item_id, last_cart_ts FROM (
  SELECT user_id, item_id, max(ts) FILTER (behavior = 'cart') AS last_cart_ts,
         max(ts) FILTER (behavior = 'buy') AS last_buy_ts
  FROM user_behavior GROUP BY user_id, item_id)
WHERE last_cart_ts IS NOT NULL AND (last_buy_ts IS NULL OR last_buy_ts < last_cart_ts)
"""

VISITOR_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(floor(ts / 86400) AS BIGINT) AS day FROM user_behavior),
first_days AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id)
SELECT cohort_day, day - cohort_day AS day_no, count(*) AS visitors
FROM days JOIN first_days USING (user_id) GROUP BY cohort_day, day
"""

NEXT_VIEWED_ITEMS_SQL = f"""
WITH {VALID_BEHAVIOR_LINES_CTE},
steps AS (
  SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY ts, line_no) AS next_item_id
  FROM valid_lines WHERE behavior = 'pv'),
counts AS (SELECT item_id, next_item_id, count(*) AS cnt FROM steps WHERE next_item_id <> item_id GROUP BY ALL)
SELECT item_id, CAST(rn AS INTEGER) AS rownum, next_item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id) AS rn FROM counts)
WHERE rn <= 3
"""


PURCHASE_JOURNEYS_SQL = """
WITH purchases AS (
  SELECT *, lag(buy_ts) OVER (PARTITION BY user_id, item_id ORDER BY buy_ts) AS before_ts
  FROM (SELECT DISTINCT user_id, item_id, ts AS buy_ts FROM user_behavior WHERE behavior = 'buy'))
SELECT p.user_id, p.item_id, p.buy_ts, min(b.ts) FILTER (b.behavior = 'pv') AS first_view_ts,
       count(DISTINCT b.ts) FILTER (b.behavior = 'pv') AS views, max(b.ts) FILTER (b.behavior = 'cart') AS last_cart_ts
FROM purchases p JOIN user_behavior b
  ON b.user_id = p.user_id AND b.item_id = p.item_id AND b.ts <= p.buy_ts AND (p.before_ts IS NULL OR b.ts > p.before_ts)
GROUP BY p.user_id, p.item_id, p.buy_ts
"""
