"""Declared schemas of the raw inputs and of the stored marts.

Nothing is inferred: every source is read against one of these, and every field is
nullable so that bad rows reach the data-quality checks instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOAN_PRODUCTS = T.StructType(
    [
        T.StructField("product_type", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("min_amount", T.IntegerType()),
        T.StructField("max_amount", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

LOAN_APPLICATIONS = T.StructType(
    [
        T.StructField("application_id", T.StringType()),
        T.StructField("applicant_id", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("requested_amount", T.DecimalType(18, 3)),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("attributes", T.StringType()),
    ]
)

STATUS_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("application_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("status_at", T.TimestampNTZType()),
        T.StructField("decision_outcome", T.StringType()),
        T.StructField("decline_reason_code", T.StringType()),
        T.StructField("event_source", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

RAW_TABLES: dict[str, T.StructType] = {
    "loan_products": LOAN_PRODUCTS,
    "loan_applications": LOAN_APPLICATIONS,
    "status_events": STATUS_EVENTS,
}

_TS = T.TimestampNTZType()

FUNNEL = T.StructType(
    [
        T.StructField("application_id", T.StringType()),
        T.StructField("submitted_at", _TS),
        T.StructField("underwriting_started_at", _TS),
        T.StructField("first_decisioned_at", _TS),
        T.StructField("final_decision_at", _TS),
        T.StructField("decision_count", T.LongType()),
        T.StructField("final_decision_outcome", T.StringType()),
        T.StructField("final_decline_reason_code", T.StringType()),
        T.StructField("funded_at", _TS),
        T.StructField("withdrawn_at", _TS),
        T.StructField("expired_at", _TS),
        T.StructField("current_status", T.StringType()),
        T.StructField("current_status_at", _TS),
    ]
)

APPLICATION_FACT = T.StructType(
    [
        T.StructField("application_id", T.StringType()),
        T.StructField("applicant_id", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("requested_amount", T.DecimalType(18, 3)),
        T.StructField("created_at", _TS),
    ]
    + list(FUNNEL.fields[1:])
    + [
        T.StructField("is_funded", T.BooleanType()),
        T.StructField("is_declined", T.BooleanType()),
        T.StructField("is_withdrawn", T.BooleanType()),
        T.StructField("is_expired", T.BooleanType()),
        T.StructField("was_redecisioned", T.BooleanType()),
        T.StructField("furthest_stage_reached", T.StringType()),
        T.StructField("is_terminal", T.BooleanType()),
        T.StructField("hours_submitted_to_underwriting", T.LongType()),
        T.StructField("hours_underwriting_to_decision", T.LongType()),
        T.StructField("hours_decision_to_funded", T.LongType()),
        T.StructField("hours_submitted_to_funded", T.LongType()),
        T.StructField("is_stale", T.BooleanType()),
    ]
)
