"""Random event logs (made up by the generator below): the fused funnel
reduction equals a direct Python reading of its definition."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from funnelkit.operators.eventlog import funnel_stages
from funnelkit.operators.staging import stage_events
from funnelkit.schemas import STATUS_EVENTS

STATUSES = ["SUBMITTED", "UNDERWRITING", "DECISIONED", "FUNDED", "WITHDRAWN", "EXPIRED", "ON_HOLD", " decisioned ", None]
BASE = dt.datetime(2026, 6, 1)

event = st.tuples(
    st.sampled_from(["A", "B", "C", None]),
    st.sampled_from(STATUSES),
    st.one_of(st.none(), st.integers(0, 6)),
    st.sampled_from(["APPROVED", "DECLINED", " declined", "", None]),
    st.sampled_from(["FRAUD_FLAG", "", None]),
    st.integers(0, 30),
)


def expected(rows):
    def order(r):
        return (r["status_at"] is not None, r["status_at"] or BASE, r["event_id"])

    apps = {}
    for r in rows:
        if r["application_id"] is not None:
            apps.setdefault(r["application_id"], []).append(r)
    out = {}
    stage_col = {
        "SUBMITTED": "submitted_at",
        "UNDERWRITING": "underwriting_started_at",
        "DECISIONED": "first_decisioned_at",
        "FUNDED": "funded_at",
        "WITHDRAWN": "withdrawn_at",
        "EXPIRED": "expired_at",
    }
    for app, rs in apps.items():
        row = {}
        for status, col in stage_col.items():
            times = [r["status_at"] for r in rs if r["status"] == status and r["status_at"] is not None]
            row[col] = min(times) if times else None
        dec = [r for r in rs if r["status"] == "DECISIONED"]
        dtimes = [r["status_at"] for r in dec if r["status_at"] is not None]
        row["final_decision_at"] = max(dtimes) if dtimes else None
        row["decision_count"] = len(dec) or None
        last_dec = max(dec, key=order) if dec else None
        row["final_decision_outcome"] = last_dec["decision_outcome"] if last_dec else None
        row["final_decline_reason_code"] = last_dec["decline_reason_code"] if last_dec else None
        last = max(rs, key=order)
        row["current_status"] = last["status"]
        row["current_status_at"] = last["status_at"]
        out[app] = row
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25), st.integers(0, 3))
def test_funnel_matches_definition(spark, events, replays):
    raw = []
    for i, (app, status, hour, outcome, reason, id_no) in enumerate(events):
        at = None if hour is None else BASE + dt.timedelta(hours=hour)
        raw.append((f"E{id_no:03d}-{i:03d}", app, status, at, outcome, reason, "src", BASE))
    raw += raw[:replays]
    staged = stage_events(spark.createDataFrame(raw, STATUS_EVENTS))
    want = expected(staged.collect())
    got = {r["application_id"]: r.asDict() for r in funnel_stages(staged).collect()}
    assert set(got) == set(want)
    for app, row in want.items():
        for col, value in row.items():
            assert got[app][col] == value, (app, col)
