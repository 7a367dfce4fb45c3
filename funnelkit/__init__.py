"""funnelkit: credit-application funnel analytics on Spark.

Raw application records, an append-only status-event log and a product catalogue
are cleaned, reduced to one lifecycle row per application, kept current through
incremental refreshes, and reported on (conversion, cycle times, decline reasons,
open work, timelines), with data-quality checks alongside. Every step is a
DataFrame function built from Spark's own operators.
"""

from funnelkit.spec import DEFAULT_SPEC, FunnelSpec

__all__ = ["DEFAULT_SPEC", "FunnelSpec"]
