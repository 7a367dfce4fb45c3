"""Data-quality checks. Each returns the violating rows (an empty result
passes); ``check_report`` runs the whole declared suite and counts failures.

Row-level checks on one relation are batched into a single aggregation with one
``count_if`` per check, so fifty checks do not mean fifty scans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import minute_boundaries
from funnelkit.spec import DEFAULT_SPEC, FunnelSpec


def check_not_null(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """Rows where ``col`` is NULL."""
    base = df if where is None else df.where(where)
    return base.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, count_col: str = "n_records") -> DataFrame:
    """One row per non-NULL value of ``col`` occurring more than once."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def check_accepted_values(
    df: DataFrame, col: str, values: Iterable[str], count_col: str = "n_records"
) -> DataFrame:
    """One row per non-NULL value of ``col`` outside ``values``, with its count."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent.field``. Parent keys are
    joined as they are: a shuffle right under the join lets adaptive execution split
    the rows of a hot key over several tasks."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("__parent_key"), "left_anti"
    )


def check_range(
    df: DataFrame, col: str, min_value=None, max_value=None, inclusive: bool = True
) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside [min_value, max_value]."""
    c = F.col(col)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return df.where(c.isNotNull() & bad)


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; NULL passes."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def check_decision_has_outcome(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Decision events with no outcome (a warning)."""
    return events.where(
        (F.col("status") == F.lit(spec.decision_status)) & F.col("decision_outcome").isNull()
    )


def check_stage_order(fact: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per fact row and step whose duration is negative."""
    steps = list(spec.ordered_steps)
    return (
        fact.select(
            "application_id",
            F.explode(
                F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("hours")) for s in steps])
            ).alias("d"),
        )
        .select("application_id", "d.step", "d.hours")
        .where(F.col("hours") < 0)
    )


def check_funded_not_declined(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_funded") & F.col("is_declined")).select(
        "application_id", "funded_at", "final_decision_at", "final_decline_reason_code"
    )


def check_exclusive_exits(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_declined") & F.col("is_withdrawn")).select(
        "application_id", "final_decision_at", "withdrawn_at"
    )


def check_decline_has_reason(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_declined") & F.col("final_decline_reason_code").isNull()).select(
        "application_id", "final_decision_at"
    )


def check_created_matches_submitted(
    apps: DataFrame, collapsed: DataFrame, tolerance_minutes: int = 5, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Records whose creation time and first submission differ by more than
    ``tolerance_minutes`` clock minutes (signed ``gap_minutes``)."""
    submitted = collapsed.where(F.col("status") == F.lit(spec.stages[0][0])).select(
        "application_id", F.col("first_status_at").alias("first_submitted_at")
    )
    gap = minute_boundaries("created_at", "first_submitted_at")
    return (
        apps.select("application_id", "created_at")
        .join(submitted, "application_id", "inner")
        .where(F.col("created_at").isNotNull() & F.col("first_submitted_at").isNotNull())
        .withColumn("gap_minutes", gap)
        .where(F.abs(F.col("gap_minutes")) > F.lit(tolerance_minutes))
    )


def check_volume_anomaly(
    df: DataFrame, col: str, lookback: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Days whose row count lies more than ``threshold`` sample deviations from
    the mean of the previous ``lookback`` observed days (rows, not calendar days;
    days without rows do not exist). The window runs over the daily series, one
    row per day, after a partial aggregation of the input."""
    daily = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.to_date(F.col(col)).alias("d"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    w = Window.orderBy("d").rowsBetween(-lookback, -1)
    scored = daily.select(
        F.col("d").cast("timestamp_ntz").alias("day"),
        "row_count",
        F.avg("row_count").over(w).alias("rolling_avg"),
        F.stddev_samp("row_count").over(w).alias("rolling_stddev"),
    )
    return scored.where(
        F.col("rolling_stddev").isNotNull()
        & (F.col("rolling_stddev") > 0)
        & (F.abs(F.col("row_count") - F.col("rolling_avg")) > F.lit(threshold) * F.col("rolling_stddev"))
    )


# --- the declared suite ----------------------------------------------------


@dataclass(frozen=True)
class Check:
    """One declared check on a named relation, with its severity. Exactly one
    of the rule fields is set:

    * ``violates``: a row predicate; failures are the rows where it is true.
    * ``unique``: a column; failures are its non-NULL values occurring twice.
    * ``accepted``: (column, values); failures are its non-NULL values outside
      ``values``.
    * ``violations``: a function of the relation set returning violating rows.
    """

    name: str
    relation: str
    severity: str
    violates: Column | None = None
    unique: str | None = None
    accepted: tuple[str, tuple[str, ...]] | None = None
    violations: Callable[[dict[str, DataFrame]], DataFrame] | None = None


def declared_checks(spec: FunnelSpec = DEFAULT_SPEC) -> list[Check]:
    """The fifty checks of the marts, in declaration order."""
    c = F.col
    statuses = list(spec.statuses)
    checks: list[Check] = []

    def nn(rel: str, col: str) -> Check:
        return Check(f"not_null_{rel}_{col}", rel, "error", violates=c(col).isNull())

    def uq(rel: str, col: str) -> Check:
        return Check(f"unique_{rel}_{col}", rel, "error", unique=col)

    def av(rel: str, col: str, values: Sequence[str]) -> Check:
        return Check(f"accepted_values_{rel}_{col}", rel, "error", accepted=(col, tuple(values)))

    # Staged applications.
    checks += [uq("stage_applications", "application_id"), nn("stage_applications", "application_id")]
    checks += [nn("stage_applications", "applicant_id"), nn("stage_applications", "product_type")]
    checks.append(
        Check(
            "relationships_stage_applications_product_type",
            "stage_applications",
            "error",
            violations=lambda t: check_relationship(
                t["stage_applications"], "product_type", t["product_dimension"], "product_type"
            ),
        )
    )
    checks += [nn("stage_applications", "channel"), av("stage_applications", "channel", spec.channels)]
    checks.append(
        Check(
            "accepted_range_stage_applications_requested_amount",
            "stage_applications",
            "error",
            violates=c("requested_amount").isNotNull() & (c("requested_amount") < 0),
        )
    )
    checks.append(nn("stage_applications", "created_at"))
    # Staged events.
    checks += [uq("stage_status_events", "event_id"), nn("stage_status_events", "event_id")]
    checks.append(nn("stage_status_events", "application_id"))
    checks.append(
        Check(
            "relationships_stage_status_events_application_id",
            "stage_status_events",
            "error",
            violations=lambda t: check_relationship(
                t["stage_status_events"], "application_id", t["stage_applications"], "application_id"
            ),
        )
    )
    checks += [nn("stage_status_events", "status"), av("stage_status_events", "status", statuses)]
    checks.append(nn("stage_status_events", "status_at"))
    checks.append(av("stage_status_events", "decision_outcome", spec.outcomes))
    checks.append(
        Check(
            "decision_has_outcome_stage_status_events",
            "stage_status_events",
            "warn",
            violates=(c("status") == F.lit(spec.decision_status)) & c("decision_outcome").isNull(),
        )
    )
    # Staged products.
    checks += [uq("stage_products", "product_type"), nn("stage_products", "product_type")]
    # Collapsed events and funnel stages.
    checks += [nn("collapse_status_events", "application_id"), nn("collapse_status_events", "status")]
    checks.append(nn("collapse_status_events", "occurrence_count"))
    checks += [uq("application_funnel_stages", "application_id"), nn("application_funnel_stages", "application_id")]
    checks.append(nn("application_funnel_stages", "current_status"))
    checks.append(av("application_funnel_stages", "current_status", statuses))
    # Application fact.
    checks += [uq("application_fact", "application_id"), nn("application_fact", "application_id")]
    checks.append(nn("application_fact", "current_status"))
    checks.append(nn("application_fact", "submitted_at"))
    checks.append(
        Check(
            "no_volume_anomaly_application_fact_submitted_at",
            "application_fact",
            "warn",
            violations=lambda t: check_volume_anomaly(t["application_fact"], "submitted_at"),
        )
    )
    checks.append(nn("application_fact", "furthest_stage_reached"))
    checks.append(av("application_fact", "furthest_stage_reached", [s for s, _ in spec.stages]))
    checks.append(av("application_fact", "final_decision_outcome", spec.outcomes))
    checks += [nn("application_fact", "is_funded"), nn("application_fact", "is_terminal")]
    for step in spec.ordered_steps:
        checks.append(
            Check(f"non_negative_{step}", "application_fact", "warn", violates=c(step) < 0)
        )
    checks.append(
        Check(
            "funded_not_declined_application_fact",
            "application_fact",
            "error",
            violates=c("is_funded") & c("is_declined"),
        )
    )
    checks.append(
        Check(
            "declined_not_withdrawn_application_fact",
            "application_fact",
            "error",
            violates=c("is_declined") & c("is_withdrawn"),
        )
    )
    # Event fact and product dimension.
    checks += [uq("event_fact", "event_id"), nn("event_fact", "event_id")]
    checks += [nn("event_fact", "application_id"), nn("event_fact", "event_sequence_number")]
    checks += [uq("product_dimension", "product_type"), nn("product_dimension", "product_type")]
    # Singular checks.
    checks.append(
        Check(
            "declines_have_reason_code",
            "application_fact",
            "error",
            violates=c("is_declined") & c("final_decline_reason_code").isNull(),
        )
    )
    checks.append(
        Check(
            "created_at_matches_first_submitted_event",
            "stage_applications",
            "warn",
            violations=lambda t: check_created_matches_submitted(
                t["stage_applications"], t["collapse_status_events"]
            ),
        )
    )
    return checks


def _relation_failures(df: DataFrame, items: list[tuple[int, Check]]) -> DataFrame:
    """Failure counts of all row, unique and accepted-values checks of one
    relation from a single pass: one aggregation over GROUPING SETS of the
    empty set (row predicates) and each checked column (its value counts).
    Returns (position, failures) rows."""
    group_cols = []
    for _, chk in items:
        col = chk.unique or (chk.accepted[0] if chk.accepted else None)
        if col and col not in group_cols:
            group_cols.append(col)
    row_checks = [(i, chk) for i, chk in items if chk.violates is not None]
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count_if(F.coalesce(chk.violates, F.lit(False))).alias(f"__c{i}") for i, chk in row_checks
    ]
    if group_cols:
        sets = [[]] + [[c] for c in group_cols]
        grouped = df.groupingSets(sets, *group_cols).agg(F.grouping_id().alias("__gid"), *aggs)
    else:
        grouped = df.agg(F.lit(0).alias("__gid"), *aggs)
    m = len(group_cols)
    whole = (1 << m) - 1

    def only(col: str) -> Column:
        # grouping_id has a bit per column, set when the column is aggregated away.
        return F.col("__gid") == F.lit(whole ^ (1 << (m - 1 - group_cols.index(col))))

    per_check = []
    for i, chk in items:
        if chk.violates is not None:
            expr = F.sum(F.when(F.col("__gid") == F.lit(whole), F.col(f"__c{i}")))
        elif chk.unique:
            c = F.col(chk.unique)
            expr = F.count_if(only(chk.unique) & c.isNotNull() & (F.col("__n") > 1))
        else:
            col, values = chk.accepted
            c = F.col(col)
            expr = F.count_if(only(col) & c.isNotNull() & ~c.isin(list(values)))
        per_check.append(F.struct(F.lit(i).alias("position"), F.coalesce(expr, F.lit(0)).cast("long").alias("failures")))
    return grouped.agg(F.array(*per_check).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def check_report(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: name, relation, severity, failures and status (pass,
    warn or error). Row, unique and accepted-values checks of one relation share
    one pass over it; checks that join relations are counted one by one."""
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    by_relation: dict[str, list[tuple[int, Check]]] = {}
    for i, chk in enumerate(checks):
        if chk.violations is None:
            by_relation.setdefault(chk.relation, []).append((i, chk))
        else:
            parts.append(
                chk.violations(tables).agg(F.count(F.lit(1)).cast("long").alias("failures"))
                .select(F.lit(i).alias("position"), "failures")
            )
    for rel, items in by_relation.items():
        parts.append(_relation_failures(tables[rel], items))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    meta = spark.createDataFrame(
        [(i, c.name, c.relation, c.severity) for i, c in enumerate(checks)],
        "position int, check_name string, relation string, severity string",
    )
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return (
        meta.join(counts, "position")
        .withColumn("status", status)
        .orderBy("position")
        .select("check_name", "relation", "severity", "failures", "status")
    )
