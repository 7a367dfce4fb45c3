"""Daily funding from a stream of made-up events: late events move applications, and a stop
at any write loses nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from funnelkit.schemas import STATUS_EVENTS
from funnelkit.sources.tables import SnapshotTable
from funnelkit.streaming import daily_funding_stream, read_event_stream

BATCHES = [
    [("A", 5), ("B", 5), ("A", 6), ("orphan", 5)],
    [("C", 7), ("B", 3), ("D", None)],  # B turns out to be funded earlier
    [("A", 5), ("C", 5)],
]
WANTED = [(dt.date(2026, 1, 3), 2, Decimal("40.000")), (dt.date(2026, 1, 5), 2, Decimal("10.000"))]


def write_batch(spark, source, n):
    at = lambda day: None if day is None else dt.datetime(2026, 1, day, 9)
    rows = [(f"E{n}{k}", a, " funded", at(day), None, None, "x", at(9)) for k, (a, day) in enumerate(BATCHES[n])]
    spark.createDataFrame(rows, STATUS_EVENTS).coalesce(1).write.mode("append").parquet(source)


@pytest.mark.parametrize("stop_at", [None, "funded_applications", "touched_days", "daily_funding"])
def test_late_events_correct_earlier_days(spark, workdir, monkeypatch, stop_at):
    apps = spark.createDataFrame([("A", 10), ("B", 20), ("B", 20), ("C", None), ("D", 1)], "application_id string, requested_amount int")
    apps = apps.withColumn("requested_amount", apps["requested_amount"].cast("decimal(18,3)"))
    run = lambda: daily_funding_stream(read_event_stream(spark, f"{workdir}/in"), apps, f"{workdir}/out", f"{workdir}/progress")
    write_batch(spark, f"{workdir}/in", 0)
    run()
    write_batch(spark, f"{workdir}/in", 1)
    if stop_at:
        failing = lambda kind: lambda self, *args: (_ for _ in ()).throw(RuntimeError("made-up stop")) if self.name == stop_at else kind(self, *args)
        with monkeypatch.context() as m:
            m.setattr(SnapshotTable, "change", failing(SnapshotTable.change))
            m.setattr(SnapshotTable, "write", failing(SnapshotTable.write))
            m.setattr(SnapshotTable, "upsert", failing(SnapshotTable.upsert))
            with pytest.raises(Exception, match="made-up stop"):
                run()
    run()
    write_batch(spark, f"{workdir}/in", 2)
    assert sorted(map(tuple, run().collect())) == WANTED
