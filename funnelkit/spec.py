"""The funnel's shape: stages, exits, decision status and the step durations.

Every stage column, flag and duration the marts produce is generated from a
``FunnelSpec``, so adding a stage is one edit here.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta


@dataclass(frozen=True)
class FunnelSpec:
    # Ordered happy-path stages as (status, entry-time column).
    stages: tuple[tuple[str, str], ...] = (
        ("SUBMITTED", "submitted_at"),
        ("UNDERWRITING", "underwriting_started_at"),
        ("DECISIONED", "first_decisioned_at"),
        ("FUNDED", "funded_at"),
    )
    # Early exits as (status, entry-time column).
    exits: tuple[tuple[str, str], ...] = (
        ("WITHDRAWN", "withdrawn_at"),
        ("EXPIRED", "expired_at"),
    )
    decision_status: str = "DECISIONED"
    approved: str = "APPROVED"
    declined: str = "DECLINED"
    # Signed step durations in clock hours: (output column, start column, end column).
    durations: tuple[tuple[str, str, str], ...] = (
        ("hours_submitted_to_underwriting", "submitted_at", "underwriting_started_at"),
        ("hours_underwriting_to_decision", "underwriting_started_at", "first_decisioned_at"),
        ("hours_decision_to_funded", "final_decision_at", "funded_at"),
        ("hours_submitted_to_funded", "submitted_at", "funded_at"),
    )
    # Steps whose negative duration means the stages ran backwards.
    ordered_steps: tuple[str, ...] = (
        "hours_submitted_to_underwriting",
        "hours_underwriting_to_decision",
        "hours_decision_to_funded",
    )
    # Allowed status changes between consecutive events, besides repeating a status.
    allowed_transitions: tuple[tuple[str, str], ...] = (
        ("SUBMITTED", "UNDERWRITING"),
        ("SUBMITTED", "WITHDRAWN"),
        ("SUBMITTED", "EXPIRED"),
        ("UNDERWRITING", "DECISIONED"),
        ("UNDERWRITING", "WITHDRAWN"),
        ("UNDERWRITING", "EXPIRED"),
        ("DECISIONED", "FUNDED"),
        ("DECISIONED", "WITHDRAWN"),
    )
    channels: tuple[str, ...] = ("web", "mobile", "branch", "partner")
    stale_after: timedelta = field(default=timedelta(days=14))
    lookback: timedelta = field(default=timedelta(days=3))

    @property
    def statuses(self) -> tuple[str, ...]:
        """The six listed statuses, stages first, then exits."""
        return tuple(s for s, _ in self.stages) + tuple(s for s, _ in self.exits)

    @property
    def outcomes(self) -> tuple[str, ...]:
        return (self.approved, self.declined)

    @property
    def stage_time(self) -> dict[str, str]:
        return dict(self.stages + self.exits)

    @property
    def funded_status(self) -> str:
        return self.stages[-1][0]

    @property
    def absorbing(self) -> tuple[str, ...]:
        """Statuses that end an application: funding and the exits."""
        return (self.funded_status,) + tuple(s for s, _ in self.exits)

    @property
    def transient(self) -> tuple[str, ...]:
        return tuple(s for s, _ in self.stages[:-1])


DEFAULT_SPEC = FunnelSpec()

# Column order of the funnel row (one per application).
FUNNEL_COLUMNS = (
    "application_id",
    "submitted_at",
    "underwriting_started_at",
    "first_decisioned_at",
    "final_decision_at",
    "decision_count",
    "final_decision_outcome",
    "final_decline_reason_code",
    "funded_at",
    "withdrawn_at",
    "expired_at",
    "current_status",
    "current_status_at",
)

# Column order of the application fact.
FACT_COLUMNS = (
    "application_id",
    "applicant_id",
    "product_type",
    "product_name",
    "product_category",
    "channel",
    "requested_amount",
    "created_at",
) + FUNNEL_COLUMNS[1:] + (
    "is_funded",
    "is_declined",
    "is_withdrawn",
    "is_expired",
    "was_redecisioned",
    "furthest_stage_reached",
    "is_terminal",
    "hours_submitted_to_underwriting",
    "hours_underwriting_to_decision",
    "hours_decision_to_funded",
    "hours_submitted_to_funded",
    "is_stale",
)

EVENT_FACT_COLUMNS = (
    "event_id",
    "application_id",
    "product_type",
    "channel",
    "status",
    "status_at",
    "decision_outcome",
    "decline_reason_code",
    "event_source",
    "event_sequence_number",
)
