"""Typed, staged inputs of a run, read once per job from a folder of raw tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.eventlog import collapse_status_events, funnel_stages
from funnelkit.operators.marts import application_fact, event_fact
from funnelkit.operators.staging import stage_applications, stage_events, stage_products
from funnelkit.sources.raw import raw_table_path, read_raw_table
from funnelkit.sources.tables import TableStore

FACT_TABLE = "application_fact"
EVENT_FACT_TABLE = "event_fact"

# Default reporting moment of the marts.
AS_OF = "2026-07-15 00:00:00"


@dataclass
class Inputs:
    """The raw tables under ``data_dir``, each read (and checked against its
    declared schema) on first use only. With ``marts_dir``, the folder a build wrote,
    both facts are read from there and no raw table is scanned for them."""

    spark: SparkSession
    data_dir: str
    marts_dir: str | None = None
    _tables: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_raw_table(self.spark, raw_table_path(self.data_dir, name), name)
        return self._tables[name]

    @property
    def raw(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in ("loan_products", "loan_applications", "status_events")}

    @property
    def raw_apps(self) -> DataFrame:
        return self.table("loan_applications")

    @property
    def raw_events(self) -> DataFrame:
        return self.table("status_events")

    @property
    def raw_products(self) -> DataFrame:
        return self.table("loan_products")

    @property
    def apps(self) -> DataFrame:
        return stage_applications(self.raw_apps)

    @property
    def events(self) -> DataFrame:
        return stage_events(self.raw_events)

    @property
    def products(self) -> DataFrame:
        return stage_products(self.raw_products)

    def funnel(self) -> DataFrame:
        return funnel_stages(self.events)

    def collapsed(self) -> DataFrame:
        return collapse_status_events(self.events)

    def fact(self, as_of: str = AS_OF) -> DataFrame:
        if self.marts_dir is not None:
            return self._stored(FACT_TABLE)
        return application_fact(self.apps, self.funnel(), self.products, as_of)

    def _stored(self, name: str) -> DataFrame:
        stored = TableStore(self.spark, self.marts_dir).read(name)
        if stored is None:
            raise FileNotFoundError(f"no stored {name} in {self.marts_dir}")
        return stored

    def event_fact(self) -> DataFrame:
        if self.marts_dir is not None:
            return self._stored(EVENT_FACT_TABLE)
        return event_fact(self.events, self.apps)

    def events_received_before(self, moment: str) -> DataFrame:
        """Staged events that had landed in the log before ``moment``."""
        return self.events.where(F.col("received_at") < F.lit(moment).cast("timestamp_ntz"))
