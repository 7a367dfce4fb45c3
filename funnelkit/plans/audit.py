"""Publishing an application fact that holds one valid row per application."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.plans.inputs import AS_OF, Inputs
from funnelkit.sources.tables import TableStore, new_run_root
from funnelkit.spec import DEFAULT_SPEC, FACT_COLUMNS, FunnelSpec

AUDIT_TABLE = "application_fact_audit"
PUBLISHED_TABLE = "application_fact_published"
HELD_BACK_TABLE = "application_fact_held_back"

CHANNELS = ("web", "mobile", "branch", "partner")
REQUIRED = ("applicant_id", "product_type", "channel", "created_at", "submitted_at", "current_status")


def row_checks(spec: FunnelSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """The error-level checks of a fact row by name; each is true where the row fails.
    They read the fact's columns, ``id_rows`` (rows with the same application_id) and
    ``known_product``."""
    c = F.col
    return {
        "application_repeated": c("id_rows") > 1,
        **{f"{name}_missing": c(name).isNull() for name in REQUIRED},
        "product_unknown": c("product_type").isNotNull() & c("known_product").isNull(),
        "channel_unlisted": ~c("channel").isin(*CHANNELS),
        "amount_negative": c("requested_amount") < 0,
        "status_unlisted": ~c("current_status").isin(*spec.statuses),
        "outcome_unlisted": ~c("final_decision_outcome").isin(*spec.outcomes),
        "declined_and_funded": c("is_declined") & c("is_funded"),
        "declined_and_withdrawn": c("is_declined") & c("is_withdrawn"),
        "declined_without_reason": c("is_declined") & c("final_decline_reason_code").isNull(),
    }


def audit_fact(fact: DataFrame, products: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The distinct rows of the fact with ``failed``, the names of the checks that they
    fail. A check that a NULL leaves open passes."""
    known = products.select("product_type", F.lit(True).alias("known_product")).distinct()
    same_id = F.count(F.lit(1)).over(Window.partitionBy("application_id"))
    joined = fact.distinct().withColumn("id_rows", same_id).join(known, "product_type", "left")
    failed = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in row_checks(spec).items()]))
    return joined.select(*FACT_COLUMNS, failed.alias("failed"))


def audited_application_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = AS_OF, marts_dir: str | None = None
) -> DataFrame:
    """Write, audit, then publish: the audited fact is stored first, then the rows held
    back with the checks they fail, and last the published fact, which is returned.

    Readers of the published fact see the last run that got through, as a new version
    counts only once it is complete."""
    inp = Inputs(spark, data_dir, marts_dir)
    store = TableStore(spark, out_dir or new_run_root(spark, "audited-fact"))
    audited = store.write(AUDIT_TABLE, audit_fact(inp.fact(as_of), inp.products))
    store.write(HELD_BACK_TABLE, audited.where(F.size("failed") > 0))
    return store.write(PUBLISHED_TABLE, audited.where(F.size("failed") == 0).drop("failed"))
