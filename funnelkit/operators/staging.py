"""Cleaning projections of the three raw tables. Each is one ``select``: no
shuffle, and Parquet column pruning reaches the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import blank_to_null, clean_lower, clean_upper


def stage_applications(raw: DataFrame) -> DataFrame:
    """One row per raw application record, repeats kept: product and channel codes
    trimmed and lower-cased, ``attributes`` carried as ``attributes_json`` text."""
    return raw.select(
        F.col("application_id"),
        F.col("applicant_id"),
        clean_lower("product_type").alias("product_type"),
        clean_lower("channel").alias("channel"),
        F.col("requested_amount").cast("decimal(18,3)").alias("requested_amount"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("attributes").alias("attributes_json"),
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """One row per raw event, repeats and retries kept. Status, outcome and reason
    are trimmed and upper-cased; a blank outcome or reason becomes NULL, while a
    blank status stays '' so that the checks can report it."""
    return raw.select(
        F.col("event_id"),
        F.col("application_id"),
        clean_upper("status").alias("status"),
        F.col("status_at").cast("timestamp_ntz").alias("status_at"),
        blank_to_null(clean_upper("decision_outcome")).alias("decision_outcome"),
        blank_to_null(clean_upper("decline_reason_code")).alias("decline_reason_code"),
        F.col("event_source"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """The product catalogue with a normalised code; inactive products kept."""
    return raw.select(
        clean_lower("product_type").alias("product_type"),
        "product_name",
        "product_category",
        "min_amount",
        "max_amount",
        "is_active",
    )
