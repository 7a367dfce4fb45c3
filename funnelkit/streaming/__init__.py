"""Structured Streaming jobs over the status-event log: keeping the funnel
current per micro-batch, live hourly status counts, and a deduplicated log."""

from funnelkit.streaming.funding import daily_funding_stream
from funnelkit.streaming.jobs import (
    dedup_event_stream,
    funnel_refresh_stream,
    read_event_stream,
    status_count_stream,
)

__all__ = [
    "daily_funding_stream",
    "dedup_event_stream",
    "funnel_refresh_stream",
    "read_event_stream",
    "status_count_stream",
]
