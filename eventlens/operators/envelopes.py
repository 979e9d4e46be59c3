"""Routing and unnesting of the hospital event topic.

Each message is an envelope ``{"input": {"type": CODE, ...}, "message":
{ARRAY_NAME: [records]}}``.  The type code selects which array holds the
records.  Parsing happens once per message (``try_parse_json``) and the
records are exploded once, so one scan of the topic can feed every metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import json as J
from eventlens.functions.time import lenient_timestamp
from eventlens.operators.columns import compute_once

# Type codes of routed messages and the array under ``message`` holding their records.
REGISTRATION = 376749
SETTLEMENT = 399303919
PRESCRIPTION = 376582
ROUTES = {
    REGISTRATION: "ODS_ENCOUNTER_REGISTER",
    SETTLEMENT: "SETTLEMENT",
    PRESCRIPTION: "ODS_CLINICAL_HERB_RECIPE",
}

# KPI metric per type code: (hash name, summed record field or None).
METRICS = {
    REGISTRATION: ("registeredIndex", None),
    SETTLEMENT: ("chargeIndex", "settlementSelfPayingAmount"),
    PRESCRIPTION: ("recipeIndex", "recipeAmount"),
}

# Exact amounts are summed at this scale before rounding half up to 6 places.
# It holds every amount that fits MONEY.
EXACT_AMOUNT = "decimal(38,15)"
MONEY = "decimal(28,6)"
ID = "decimal(38,0)"


def _by_type(type_col: Column, values: dict[int, Column]) -> Column:
    expr = None
    for code, value in values.items():
        expr = (F.when if expr is None else expr.when)(type_col == F.lit(code), value)
    return expr


def route(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``envelope`` (variant), ``type`` (BIGINT), ``records``
    (``array<variant>`` for routed types) and ``status``.

    ``status`` is ``ok`` for a routed message with its array, ``other`` for a
    valid message of another type, or the reason it cannot be processed:
    ``not_json``, ``no_type`` (no integer ``input.type``; quoted digits count)
    or ``no_array`` (a routed type whose array is missing).
    """
    out = J.with_parsed(messages, "envelope", value_col)
    v = F.col("envelope")
    out = compute_once(out, {"type": J.integer_at(v, "$.input.type", "bigint")})
    t = F.col("type")
    out = compute_once(
        out, {"records": _by_type(t, {code: J.array_at(v, f"$.message.{name}") for code, name in ROUTES.items()})}
    )
    routed = t.isin(list(ROUTES))
    status = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(t.isNull(), F.lit("no_type"))
        .when(routed & F.col("records").isNull(), F.lit("no_array"))
        .when(routed, F.lit("ok"))
        .otherwise(F.lit("other"))
    )
    return out.withColumn("status", status)


def unnest(routed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of every ``ok`` message: the kept columns (default
    ``msg_offset``), ``type``, ``position`` (0-based) and ``record`` (variant)."""
    keep = keep if keep is not None else ["msg_offset"]
    return routed.where(F.col("status") == "ok").select(
        *keep, "type", F.posexplode("records").alias("position", "record")
    )


def field_text(record: Column, name: str) -> Column:
    """One field of a record as text, matching its name ignoring case and
    underscores.  Cheaper than a full record map when one field is needed."""
    entries = F.map_entries(F.try_variant_get(record, "$", "map<string,string>"))
    wanted = F.lit(name.lower().replace("_", ""))
    return F.get(F.filter(entries, lambda e: J.normalise_key(e["key"]) == wanted), 0)["value"]


def exact_amount(text: Column) -> Column:
    """An amount as an exact decimal; NULL if absent or unparseable."""
    return text.try_cast(EXACT_AMOUNT)


def round_money(total: Column) -> Column:
    """Round an exact total half up to six decimals as ``DECIMAL(38,6)``."""
    return F.round(total, 6).cast("decimal(38,6)")


def metric_records(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per record of a routed message: ``msg_offset``, ``metric``
    and ``amount`` (exact decimal or NULL; NULL for registrations)."""
    recs = unnest(route(messages, value_col))
    t = F.col("type")
    metric = _by_type(t, {code: F.lit(m) for code, (m, _) in METRICS.items()})
    amount = _by_type(
        t,
        {
            code: exact_amount(field_text(F.col("record"), f)) if f else F.lit(None).cast(EXACT_AMOUNT)
            for code, (_, f) in METRICS.items()
        },
    )
    return recs.select("msg_offset", metric.alias("metric"), amount.alias("amount"))


# Record layouts: (output column, source field, Spark type).  Source fields
# match ignoring case and underscores.  Money is DECIMAL(28,6), ids DECIMAL(38,0).
REGISTRATION_FIELDS = [
    ("cevent", "cevent", "string"),
    ("cancel_reason", "CancelReason", "string"),
    ("ods_id", "OdsId", "string"),
    ("id", "Id", "string"),
    ("register_id", "RegisterId", ID),
    ("encounter_id", "EncounterId", ID),
    ("cs_channel_type_code", "CsChannelTypeCode", ID),
    ("encounter_charge_status", "EncounterChargeStatus", ID),
    ("registering_operator_id", "RegisteringOperatorId", ID),
    ("cancel_method_code", "CancelMethodCode", ID),
    ("canceling_operator_id", "CancelingOperatorId", ID),
    ("hospital_soid", "HospitalSoid", ID),
    ("additional_number_flag", "AdditionalNumberFlag", ID),
    ("biz_resource_id", "BizResourceId", ID),
    ("registered_at", "RegisteredAt", "timestamp"),
    ("canceled_at", "CanceledAt", "timestamp"),
    ("modified_at", "ModifiedAt", "timestamp"),
    ("created_at", "CreatedAt", "timestamp"),
    ("registered_expired_at", "RegisteredExpiredAt", "timestamp"),
    ("ods_timestamp", "OdsTimestamp", "timestamp"),
    ("ods_createdate", "OdsCreatedate", "timestamp"),
    ("is_del", "IsDel", "smallint"),
    ("ods_state", "OdsState", "smallint"),
    ("ts", "ts", "bigint"),
]

SETTLEMENT_FIELDS = [
    ("settlement_id", "settlementId", ID),
    ("charge_id", "chargeId", ID),
    ("bill_id", "billId", ID),
    ("personal_identity_id", "personalIdentityId", ID),
    ("biz_role_id", "bizRoleId", ID),
    ("insurance_reimburse_type_code", "insuranceReimburseTypeCode", ID),
    ("settlement_status", "settlementStatus", ID),
    ("settlement_account_status", "settlementAccountStatus", ID),
    ("settlement_retail_amount", "settlementRetailAmount", MONEY),
    ("settlement_discount_amount", "settlementDiscountAmount", MONEY),
    ("settlement_insur_reim_amount", "settlementInsurReimAmount", MONEY),
    ("settlement_self_paying_amount", "settlementSelfPayingAmount", MONEY),
    ("settlement_rounding_amount", "settlementRoundingAmount", MONEY),
    ("refund_settlement_id", "refundSettlementId", ID),
    ("created_by", "createdBy", ID),
    ("payment_settled_by", "paymentSettledBy", ID),
    ("chrg_win_id", "chrgWinId", ID),
    ("hospital_soid", "hospitalSoid", ID),
    ("pos_code", "posCode", ID),
    ("person_id", "personId", ID),
    ("valid_flag", "validFlag", ID),
    ("settlement_standard_amount", "settlementStandardAmount", MONEY),
    ("settlement_seq_no", "settlementSeqNo", "string"),
    ("identity_no", "identityNo", "string"),
    ("create_employee_no", "createEmployeeNo", "string"),
    ("payment_settled_employee_no", "paymentSettledEmployeeNo", "string"),
    ("ods_id", "OdsId", "string"),
    ("id", "Id", "string"),
    ("settled_at", "settledAt", "timestamp"),
    ("modified_at", "modifiedAt", "timestamp"),
    ("created_at", "createdAt", "timestamp"),
    ("ods_timestamp", "OdsTimestamp", "timestamp"),
    ("ods_createdate", "OdsCreatedate", "timestamp"),
    ("is_del", "isDel", "smallint"),
    ("ods_state", "OdsState", "smallint"),
    ("ts", "ts", "bigint"),
]

PRESCRIPTION_FIELDS = [
    ("cevent", "cevent", "string"),
    ("recipe_no", "recipeNo", "string"),
    ("ods_id", "odsId", "string"),
    ("id", "id", "string"),
    ("recipe_id", "recipeId", ID),
    ("cli_order_id", "cliOrderId", ID),
    ("recipe_status_flag", "recipeStatusFlag", ID),
    ("recipe_amount", "recipeAmount", MONEY),
    ("pharmacy_id", "pharmacyId", ID),
    ("encounter_id", "encounterId", ID),
    ("printed_flag", "printedFlag", ID),
    ("printer_id", "printerId", ID),
    ("hospital_soid", "hospitalSoid", ID),
    ("seq_no", "seqNo", "int"),
    ("printed_at", "printedAt", "timestamp"),
    ("created_at", "createdAt", "timestamp"),
    ("modified_at", "modifiedAt", "timestamp"),
    ("ods_createdate", "odsCreatedate", "timestamp"),
    ("ods_timestamp", "odsTimestamp", "timestamp"),
    ("is_del", "isDel", "smallint"),
    ("ods_state", "odsState", "smallint"),
    ("ts", "ts", "bigint"),
]

LAYOUTS = {REGISTRATION: REGISTRATION_FIELDS, SETTLEMENT: SETTLEMENT_FIELDS, PRESCRIPTION: PRESCRIPTION_FIELDS}


def typed_value(text: Column, type_name: str) -> Column:
    """Record field text to its column type; unparseable text gives NULL."""
    if type_name == "string":
        return text
    if type_name == "timestamp":
        return lenient_timestamp(text)
    if type_name.startswith("decimal") and type_name != ID:
        return text.try_cast(type_name)
    return J.integer_text(text, type_name)


def record_maps(recs: DataFrame) -> DataFrame:
    """Add ``_m``: each record as a map keyed by normalised field names,
    built once per record so any number of field lookups can share it."""
    recs = compute_once(recs, {"_entries": J.normalised_entries(F.col("record"))})
    return compute_once(recs, {"_m": J.entries_map(F.col("_entries"))}).drop("_entries")


def typed_records(messages: DataFrame, type_code: int, value_col: str = "value") -> DataFrame:
    """One typed row per record of ``type_code``: ``msg_offset``,
    ``position`` and the layout's columns in snake_case."""
    return typed_routed(route(messages, value_col), type_code)


def typed_routed(routed: DataFrame, type_code: int) -> DataFrame:
    """:func:`typed_records` of messages that are already routed."""
    recs = record_maps(unnest(routed.where(F.col("type") == type_code)))
    cols = [
        typed_value(J.record_text(F.col("_m"), src), t).alias(name) for name, src, t in LAYOUTS[type_code]
    ]
    return recs.select("msg_offset", F.col("position").cast("int").alias("position"), *cols)


# Record id and summed amount (or None) per type code.
VERSIONED = {
    REGISTRATION: ("RegisterId", None),
    SETTLEMENT: ("settlementId", "settlementSelfPayingAmount"),
    PRESCRIPTION: ("recipeId", "recipeAmount"),
}


def record_versions(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per delivered version of a record with an id: ``type``, ``id``,
    ``msg_offset``, ``position``, and what it adds to its day's figures:
    ``hospital_soid``, ``day_start_ms`` and ``amount``.  ``counted`` is false
    for deleted records and those without a hospital or time."""
    recs = record_maps(unnest(route(messages, value_col)))
    m, t = F.col("_m"), F.col("type")
    ids = {code: J.record_text(m, name) for code, (name, _) in VERSIONED.items()}
    amounts = {code: exact_amount(J.record_text(m, name)) for code, (_, name) in VERSIONED.items() if name}
    ts = typed_value(J.record_text(m, "ts"), "bigint")
    versions = recs.select(
        "type", typed_value(_by_type(t, ids), ID).alias("id"), "msg_offset", "position",
        typed_value(J.record_text(m, "hospitalSoid"), ID).alias("hospital_soid"),
        (ts - F.pmod(ts, F.lit(86_400_000))).alias("day_start_ms"), _by_type(t, amounts).alias("amount"),
        F.coalesce(typed_value(J.record_text(m, "isDel"), "smallint") == 1, F.lit(False)).alias("deleted"),
    )
    counted = ~F.col("deleted") & F.col("hospital_soid").isNotNull() & F.col("day_start_ms").isNotNull()
    return versions.where(F.col("id").isNotNull()).withColumn("counted", counted).drop("deleted")


def daily_figures(entries: DataFrame, sign: Column) -> DataFrame:
    """Records and exact amounts per hospital and day.  An entry counts once
    with ``sign`` 1 and is taken back with -1."""
    t = F.col("type")

    def number(code: int) -> Column:
        return F.sum(F.when(t == code, sign).otherwise(0)).cast("bigint")

    def total(code: int) -> Column:
        amount = F.when(t == code, F.col("amount"))
        some = F.sum(F.when(amount.isNotNull(), sign)) > 0
        return F.when(some, round_money(F.sum(F.when(sign > 0, amount).otherwise(-amount))))

    figures = entries.groupBy("hospital_soid", "day_start_ms").agg(
        number(REGISTRATION).alias("registrations"),
        number(SETTLEMENT).alias("settlements"), total(SETTLEMENT).alias("self_paid"),
        number(PRESCRIPTION).alias("prescriptions"), total(PRESCRIPTION).alias("recipe_amount"),
    )
    return figures.where("registrations + settlements + prescriptions > 0")
