"""Reference SQL (DuckDB dialect) for the hospital jobs over ``his_envelopes``.

Record fields are looked up ignoring case and underscores; the unnesting
queries are generated from the same record layouts the jobs use.
"""

from eventlens.operators import envelopes as E

# Envelopes parsed, typed and routed; ``records`` has one row per element of
# the routed array of every valid message.
ROUTED_CTE = r"""
env AS (SELECT msg_offset, CASE WHEN json_valid(value) THEN value END AS j FROM his_envelopes),
env_typed AS (
  SELECT msg_offset, j,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.input.type'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.input.type') AS BIGINT) END AS type
  FROM env),
env_routed AS (
  SELECT msg_offset, j, type,
         CASE type WHEN 376749 THEN json_extract(j, '$.message.ODS_ENCOUNTER_REGISTER')
                   WHEN 399303919 THEN json_extract(j, '$.message.SETTLEMENT')
                   WHEN 376582 THEN json_extract(j, '$.message.ODS_CLINICAL_HERB_RECIPE') END AS arr
  FROM env_typed),
env_status AS (
  SELECT *, CASE WHEN j IS NULL THEN 'not_json'
                 WHEN type IS NULL THEN 'no_type'
                 WHEN type IN (376749, 399303919, 376582) AND coalesce(json_type(arr), '') <> 'ARRAY' THEN 'no_array'
                 WHEN type IN (376749, 399303919, 376582) THEN 'ok'
                 ELSE 'other' END AS status
  FROM env_routed),
records AS (
  SELECT msg_offset, type, CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS position, unnest(recs) AS rec
  FROM (SELECT msg_offset, type, from_json(arr, '["JSON"]') AS recs FROM env_status WHERE status = 'ok')),
record_keys AS (SELECT *, json_keys(rec) AS ks FROM records)
"""


def _field(name: str) -> str:
    """Text of record field ``name`` matched ignoring case and underscores."""
    norm = name.lower().replace("_", "")
    return (
        "json_extract_string(rec, '$.\"' || "
        f"list_filter(ks, lambda k: lower(replace(k, '_', '')) = '{norm}')[1] || '\"')"
    )


def _typed(text: str, type_name: str) -> str:
    if type_name == "string":
        return text
    if type_name == "timestamp":
        return (
            f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN make_timestamp(CAST({text} AS BIGINT) * 1000) "
            f"ELSE coalesce(try_strptime({text}, '%Y-%m-%d %H:%M:%S'), try_strptime({text}, '%Y/%m/%d %H:%M:%S'))"
            " - INTERVAL 8 HOUR END"
        )
    if type_name.startswith("decimal"):
        return f"TRY_CAST({text} AS {type_name.upper()})"
    duck = {"smallint": "SMALLINT", "int": "INTEGER", "bigint": "BIGINT"}[type_name]
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {duck}) END"


def _unnest_sql(code: int) -> str:
    layout = E.LAYOUTS[code]
    texts = ",\n         ".join(f"{_field(src)} AS t_{name}" for name, src, _ in layout)
    typed = ",\n       ".join(f"{_typed('t_' + name, t)} AS {name}" for name, _, t in layout)
    return f"""
WITH {ROUTED_CTE},
t AS (
  SELECT msg_offset, position,
         {texts}
  FROM record_keys WHERE type = {code})
SELECT msg_offset, position,
       {typed}
FROM t
"""


KPI_RECORDS_CTE = ROUTED_CTE + f""",
kpi_records AS (
  SELECT msg_offset,
         CASE type WHEN 376749 THEN 'registeredIndex' WHEN 399303919 THEN 'chargeIndex'
                   WHEN 376582 THEN 'recipeIndex' END AS metric,
         CASE type WHEN 399303919 THEN TRY_CAST({_field('settlementSelfPayingAmount')} AS DECIMAL(38,15))
                   WHEN 376582 THEN TRY_CAST({_field('recipeAmount')} AS DECIMAL(38,15)) END AS amount
  FROM record_keys)
"""

ROUTE_ENVELOPES_SQL = f"""
WITH {ROUTED_CTE}
SELECT msg_offset, CAST(type AS INTEGER) AS type FROM env_status WHERE type IN (376749, 399303919, 376582)
"""

ENVELOPE_QUARANTINE_SQL = f"""
WITH {ROUTED_CTE}
SELECT msg_offset, status AS reason FROM env_status WHERE status IN ('not_json', 'no_type', 'no_array')
"""

ENVELOPE_TYPE_COUNTS_SQL = f"""
WITH {ROUTED_CTE},
m AS (SELECT type, json_extract(j, '$.message') AS msg FROM env_typed),
n AS (
  SELECT type, coalesce(list_sum(list_transform(
           CASE WHEN json_type(msg) = 'OBJECT' THEN json_keys(msg) ELSE []::VARCHAR[] END,
           lambda k: CASE WHEN json_type(msg, '$."' || k || '"') = 'ARRAY'
                     THEN json_array_length(msg, '$."' || k || '"') ELSE 0 END)), 0) AS records
  FROM m)
SELECT type, count(*) AS messages, CAST(sum(records) AS BIGINT) AS records FROM n GROUP BY type
"""

HOSPITAL_KPI_BOARD_SQL = f"""
WITH {KPI_RECORDS_CTE}
SELECT metric, count(*) AS count, CAST(round(sum(amount), 6) AS DECIMAL(38,6)) AS sum
FROM kpi_records GROUP BY metric
"""

REGISTRATION_KPI_SQL = f"""
WITH {KPI_RECORDS_CTE}
SELECT count(*) AS count FROM kpi_records WHERE metric = 'registeredIndex'
"""

CHARGE_KPI_SQL = f"""
WITH {KPI_RECORDS_CTE}
SELECT count(*) AS count, CAST(round(sum(amount), 6) AS DECIMAL(38,6)) AS sum
FROM kpi_records WHERE metric = 'chargeIndex'
"""

PRESCRIPTION_KPI_SQL = f"""
WITH {KPI_RECORDS_CTE}
SELECT count(*) AS count, CAST(round(sum(amount), 6) AS DECIMAL(38,6)) AS sum
FROM kpi_records WHERE metric = 'recipeIndex'
"""

KPI_HASH_FIELDS_SQL = f"""
WITH {KPI_RECORDS_CTE},
totals AS (SELECT metric, count(*) AS cnt, sum(amount) AS total FROM kpi_records GROUP BY metric)
SELECT metric AS key, 'count' AS field, CAST(cnt AS VARCHAR) AS value FROM totals
UNION ALL
SELECT metric, 'sum',
       coalesce(regexp_replace(regexp_replace(CAST(total AS VARCHAR), '0+$', ''), '\\.$', ''), 'null')
FROM totals WHERE metric IN ('chargeIndex', 'recipeIndex')
"""

UNNEST_REGISTRATIONS_SQL = _unnest_sql(E.REGISTRATION)
UNNEST_SETTLEMENTS_SQL = _unnest_sql(E.SETTLEMENT)
UNNEST_PRESCRIPTIONS_SQL = _unnest_sql(E.PRESCRIPTION)

REGISTRATIONS_PER_10MIN_SQL = f"""
WITH {ROUTED_CTE},
r AS (
  SELECT msg_offset, position,
         {_typed(_field('ts'), 'bigint')} AS ts,
         TRY_CAST({_field('HospitalSoid')} AS DECIMAL(38,0)) AS hospital_soid
  FROM record_keys WHERE type = 376749),
w AS (
  SELECT *, max(ts) OVER (ORDER BY msg_offset, position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20000 AS wm,
         ts - ((ts % 600000) + 600000) % 600000 AS ws
  FROM r WHERE ts IS NOT NULL AND hospital_soid IS NOT NULL)
SELECT hospital_soid, make_timestamp(ws * 1000) AS window_start, count(*) AS registrations
FROM w WHERE wm IS NULL OR ws + 600000 > wm GROUP BY 1, 2
"""

HOSPITAL_HOURLY_CHARGES_SQL = f"""
WITH {ROUTED_CTE},
r AS (
  SELECT {_typed(_field('ts'), 'bigint')} AS ts,
         TRY_CAST({_field('hospitalSoid')} AS DECIMAL(38,0)) AS hospital_soid,
         TRY_CAST({_field('settlementSelfPayingAmount')} AS DECIMAL(38,15)) AS amount
  FROM record_keys WHERE type = 399303919)
SELECT hospital_soid, make_timestamp((ts - ((ts % 3600000) + 3600000) % 3600000) * 1000) AS hour_start,
       count(*) AS settlements, CAST(round(sum(amount), 6) AS DECIMAL(38,6)) AS self_paid
FROM r WHERE ts IS NOT NULL AND hospital_soid IS NOT NULL GROUP BY 1, 2
"""

SETTLEMENT_LATEST_UPSERT_SQL = f"""
WITH {ROUTED_CTE},
r AS (
  SELECT msg_offset, position,
         TRY_CAST({_field('settlementId')} AS DECIMAL(38,0)) AS settlement_id,
         TRY_CAST({_field('settlementSelfPayingAmount')} AS DECIMAL(28,6)) AS self_paying_amount,
         {_typed(_field('isDel'), 'smallint')} AS is_del,
         TRY_CAST({_field('hospitalSoid')} AS DECIMAL(38,0)) AS hospital_soid
  FROM record_keys WHERE type = 399303919)
SELECT settlement_id, msg_offset, self_paying_amount, is_del, hospital_soid FROM (
  SELECT *, row_number() OVER (PARTITION BY settlement_id ORDER BY msg_offset DESC, position DESC) AS rn
  FROM r WHERE settlement_id IS NOT NULL)
WHERE rn = 1
"""

TOPIC_READ_FROM_OFFSET_SQL = """
SELECT msg_offset, arrival_ms, value FROM his_envelopes
"""

HOSPITAL_DAILY_PRESCRIPTIONS_SQL = f"""
WITH {ROUTED_CTE},
r AS (
  SELECT {_typed(_field('ts'), 'bigint')} AS ts,
         TRY_CAST({_field('hospitalSoid')} AS DECIMAL(38,0)) AS hospital_soid,
         TRY_CAST({_field('recipeAmount')} AS DECIMAL(38,15)) AS amount
  FROM record_keys WHERE type = 376582)
SELECT hospital_soid, make_timestamp((ts - ((ts % 86400000) + 86400000) % 86400000) * 1000) AS day,
       count(*) AS prescriptions, CAST(round(sum(amount), 6) AS DECIMAL(38,6)) AS amount
FROM r WHERE ts IS NOT NULL AND hospital_soid IS NOT NULL GROUP BY 1, 2
"""

HOSPITAL_TABLES_LOAD_SQL = f"""
WITH {ROUTED_CTE}
SELECT msg_offset,
       CASE WHEN status <> 'ok' THEN 'quarantine' WHEN type = 376749 THEN 'registrations'
            WHEN type = 399303919 THEN 'settlements' ELSE 'prescriptions' END AS target,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(arr) ELSE 1 END AS BIGINT) AS rows_written
FROM env_status WHERE status <> 'other'
"""

HOSPITAL_DAILY_CLOSE_SQL = f"""
WITH {ROUTED_CTE},
versions AS (
  SELECT type, msg_offset, position,
         CASE type WHEN 376749 THEN {_typed(_field('RegisterId'), 'decimal(38,0)')}
                   WHEN 399303919 THEN {_typed(_field('settlementId'), 'decimal(38,0)')}
                   ELSE {_typed(_field('recipeId'), 'decimal(38,0)')} END AS id,
         {_typed(_field('isDel'), 'smallint')} AS is_del, {_typed(_field('hospitalSoid'), 'decimal(38,0)')} AS hospital_soid,
         {_typed(_field('ts'), 'bigint')} AS ts,
         TRY_CAST(CASE type WHEN 399303919 THEN {_field('settlementSelfPayingAmount')}
                            WHEN 376582 THEN {_field('recipeAmount')} END AS DECIMAL(38,15)) AS amount
  FROM record_keys),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY type, id ORDER BY msg_offset DESC, position DESC) AS age
  FROM versions WHERE id IS NOT NULL)
SELECT hospital_soid, CAST(floor(ts / 86400000) AS BIGINT) * 86400000 AS day_start_ms,
       count(*) FILTER (type = 376749) AS registrations, count(*) FILTER (type = 399303919) AS settlements,
       CAST(round(sum(amount) FILTER (type = 399303919), 6) AS DECIMAL(38,6)) AS self_paid,
       count(*) FILTER (type = 376582) AS prescriptions,
       CAST(round(sum(amount) FILTER (type = 376582), 6) AS DECIMAL(38,6)) AS recipe_amount
FROM latest WHERE age = 1 AND coalesce(is_del, 0) <> 1 AND hospital_soid IS NOT NULL AND ts IS NOT NULL
GROUP BY hospital_soid, day_start_ms
"""
