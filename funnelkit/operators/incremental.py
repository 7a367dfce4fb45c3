"""Incremental maintenance of the funnel stages and the application fact.

A stored table's high-water mark is its latest ``current_status_at``; every
application with an event at or after ``mark - lookback`` is recomputed from its
whole history and upserted. The mark is a one-value aggregate of the stored
table; only that value reaches the driver, and it comes back as a literal so
that the cutoff filter is pushed into the Parquet scan of the event log.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import as_of_literal
from funnelkit.operators.eventlog import funnel_stages
from funnelkit.operators.marts import application_fact
from funnelkit.sources.upsert import merge_upsert, sync_columns
from funnelkit.schemas import APPLICATION_FACT
from funnelkit.spec import DEFAULT_SPEC, FunnelSpec


def high_water_mark(target: DataFrame | None) -> datetime | None:
    """Latest ``current_status_at`` of ``target``; None when there is no target,
    when it is empty, or when none of its rows has a time."""
    if target is None:
        return None
    return target.agg(F.max("current_status_at").alias("m")).first()["m"]


def recently_active(events: DataFrame, target: DataFrame | None, lookback: timedelta) -> DataFrame:
    """Distinct non-NULL application ids with an event at or after the target's
    mark minus ``lookback``; all of them on a first run. An empty target (no
    mark) is a first run too."""
    ids = events.where(F.col("application_id").isNotNull())
    mark = high_water_mark(target)
    if mark is not None:
        cutoff = as_of_literal(mark - lookback)
        ids = ids.where(F.col("status_at") >= cutoff)
    return ids.select("application_id").distinct()


def funnel_for_keys(events: DataFrame, keys: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Funnel rows of the applications in ``keys``, each from its whole history.

    The log is filtered before it is aggregated. Adaptive execution broadcasts the
    keys when they turn out small, as after a usual refresh, so only the selected
    applications are shuffled."""
    return funnel_stages(events.join(keys, "application_id", "left_semi"), spec)


def refresh_funnel(
    events: DataFrame,
    target: DataFrame | None,
    lookback: timedelta = DEFAULT_SPEC.lookback,
    spec: FunnelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The stored funnel with recently active applications recomputed from their
    whole history and upserted; other rows stay as stored."""
    active = recently_active(events, target, lookback)
    fresh = funnel_for_keys(events, active, spec)
    if target is None:
        return fresh
    return merge_upsert(target.select(*fresh.columns), fresh, "application_id")


def refresh_application_fact(
    apps: DataFrame,
    events: DataFrame,
    funnel: DataFrame,
    products: DataFrame,
    target: DataFrame | None,
    as_of: str | datetime,
    lookback: timedelta = DEFAULT_SPEC.lookback,
    spec: FunnelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The stored fact with the rows of recently active applications (by the
    fact's own mark) deleted and rebuilt from their current records and the
    refreshed funnel. A drifted stored schema is aligned first: missing columns
    become NULL, removed ones are dropped. Without a stored row that has a time, the
    fact is built for all applications, those without events included."""
    if high_water_mark(target) is None:
        return application_fact(apps, funnel, products, as_of, spec)
    active = recently_active(events, target, lookback)
    fresh = application_fact(
        apps.join(active, "application_id", "left_semi"),
        funnel.join(active, "application_id", "left_semi"),
        products,
        as_of,
        spec,
    )
    stored = sync_columns(target, APPLICATION_FACT)
    return merge_upsert(stored, fresh, "application_id", replace_keys=active)
