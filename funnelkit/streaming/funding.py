"""Each day's funded applications and amounts, kept current from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.staging import stage_events
from funnelkit.schemas import STATUS_EVENTS
from funnelkit.sources.tables import TableStore, rows_of
from funnelkit.spec import DEFAULT_SPEC, FunnelSpec

FUNDED_TABLE = "funded_applications"
DAILY_TABLE = "daily_funding"
MOVED_TABLE = "moved_applications"
TOUCHED_TABLE = "touched_days"

def daily_funding(funded: DataFrame, apps: DataFrame) -> DataFrame:
    """Application records and their requested amounts by ``funding_day`` of ``funded``
    (application_id, funding_day). Records that are repeated count each."""
    records = apps.select("application_id", "requested_amount")
    return (
        funded.join(records, "application_id")
        .groupBy("funding_day")
        .agg(
            F.count(F.lit(1)).alias("funded_applications"),
            F.sum("requested_amount").cast("decimal(28,3)").alias("requested_total"),
        )
    )


def daily_funding_stream(
    stream: DataFrame, apps: DataFrame, root: str, checkpoint: str, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Keep daily funding totals current from the event stream, and return them.

    The stream's state holds the earliest funding time of every application. A micro-batch
    gives the applications whose funding it saw. Their days are stored, and the totals of
    the days that they joined or left are counted anew from the stored applications. So a
    late event takes an application out of one day and adds it to another, and a batch
    that runs again after a stop changes nothing."""
    store = TableStore(stream.sparkSession, root)
    funded, daily, touched = (store.table(name) for name in (FUNDED_TABLE, DAILY_TABLE, TOUCHED_TABLE))
    funding = F.to_date(F.min("status_at")).alias("funding_day")
    updates = (
        stage_events(stream)
        .where((F.col("status") == spec.funded_status) & F.col("application_id").isNotNull() & F.col("status_at").isNotNull())
        .groupBy("application_id")
        .agg(funding)
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not daily.exists():
            now = store.write(FUNDED_TABLE, batch)
            daily.write(daily_funding(now, apps))
            return
        moved = store.write(MOVED_TABLE, batch)
        left = rows_of(funded.read(), moved, "application_id").select("funding_day")
        days = left.unionByName(moved.select("funding_day")).withColumn("batch", F.lit(batch_id))
        # After a stop the applications may have moved already; the days they left are known from then.
        if touched.exists():
            days = days.unionByName(touched.read().where(F.col("batch") == batch_id))
        touched.write(days.distinct())
        funded.upsert("application_id", moved)
        now = funded.read()
        daily.change("funding_day", touched.read(), lambda days: daily_funding(rows_of(now, days, "funding_day"), apps))

    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = daily.read()
    if stored is None:
        none = stage_events(stream.sparkSession.createDataFrame([], STATUS_EVENTS))
        return daily_funding(none.select("application_id", F.to_date("status_at").alias("funding_day")), apps)
    return stored
