"""A small hand-made funnel: 14 applications and 46 status events. It has funded,
declined, withdrawn and expired applications, a repeated submission, an appeal, a
missing amount, a creation lag, funding before the decision and open work. All values
are made up for the tests. Times are March 2025."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from funnelkit.schemas import LOAN_APPLICATIONS, LOAN_PRODUCTS, STATUS_EVENTS

SRC = "intake"

# number: (channel, amount, [(code, "day hour:minute", reason, source)])
# code: S submitted, U underwriting, A approved, D declined, F funded, W withdrawn, X expired
CASES = {
    1: ("web", 4200, [("S", "03 08:10"), ("U", "03 11:50"), ("A", "05 16:20"), ("F", "06 09:05")]),
    2: ("branch", 950, [("S", "03 12:40"), ("U", "04 09:00"), ("D", "04 15:30", "DTI_TOO_HIGH")]),
    3: (
        "mobile",
        7700,
        [("S", "04 10:00"), ("U", "04 10:59"), ("D", "05 11:00", "INCOMPLETE_DOCUMENTS"), ("A", "09 08:15"), ("F", "09 17:45")],
    ),
    4: ("partner", 15800, [("S", "05 13:20"), ("U", "05 18:05"), ("A", "06 12:00"), ("W", "07 07:30")]),
    5: ("web", 600, [("S", "06 21:15"), ("W", "06 21:40")]),
    6: ("mobile", 2300, [("S", "02 09:30"), ("U", "03 10:00"), ("X", "17 00:00")]),
    7: (
        "web",
        8800,
        [("S", "10 09:00"), ("S", "10 09:01", None, SRC + "_retry"), ("U", "10 13:30"), ("A", "12 10:30"), ("F", "13 14:10")],
    ),
    8: ("partner", 21000, [("S", "11 08:00"), ("U", "11 12:20"), ("F", "12 09:10", None, "payout"), ("A", "12 11:25")]),
    9: ("branch", None, [("S", "12 15:00"), ("U", "13 08:00"), ("A", "14 09:00"), ("F", "14 16:00")]),
    10: ("web", 3100, [("S", "27 10:10")]),
    11: ("mobile", 5400, [("S", "25 09:00"), ("U", "25 16:45")]),
    12: ("web", 9900, [("S", "13 10:00"), ("U", "13 12:00"), ("A", "14 18:00")]),
    13: ("web", 1200, [("S", "16 10:00"), ("U", "16 11:00"), ("D", "17 09:00", "FRAUD_FLAG")]),
    14: ("branch", 6600, [("S", "17 10:00"), ("U", "18 11:00"), ("D", "19 12:00", "DTI_TOO_HIGH")]),
}

# Entered in the application system 95 minutes before its submission.
CREATED_EARLY = {13: "16 08:25"}

_STATUS = {
    "S": "SUBMITTED",
    "U": "UNDERWRITING",
    "A": "DECISIONED",
    "D": "DECISIONED",
    "F": "FUNDED",
    "W": "WITHDRAWN",
    "X": "EXPIRED",
}


def ts(day_time: str) -> dt.datetime:
    day, hm = day_time.split()
    h, m = hm.split(":")
    return dt.datetime(2025, 3, int(day), int(h), int(m))


def app_id(n: int) -> str:
    return f"APP-{n:04d}"


def event_rows() -> list[tuple]:
    rows = []
    eid = 0
    for n, (_, _, events) in CASES.items():
        for ev in events:
            eid += 1
            code, when = ev[0], ev[1]
            reason = ev[2] if len(ev) > 2 else None
            source = ev[3] if len(ev) > 3 else SRC
            outcome = {"A": "APPROVED", "D": "DECLINED"}.get(code)
            at = ts(when)
            rows.append((f"EVT-{eid:05d}", app_id(n), _STATUS[code], at, outcome, reason, source, at))
    return rows


def application_rows() -> list[tuple]:
    rows = []
    for n, (channel, amount, events) in CASES.items():
        created = ts(CREATED_EARLY.get(n, events[0][1]))
        amt = None if amount is None else Decimal(amount)
        rows.append((app_id(n), f"CUST-{700 + n}", "car_loan", channel, amt, created, "{}"))
    return rows


PRODUCT_ROWS = [
    ("car_loan", "Car Loan", "secured_lending", 500, 40000, True),
    ("gadget_loan", "gadget loan", "consumer_lending", 100, 3000, False),
]


def frames(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(raw applications, raw events, raw products)."""
    return (
        spark.createDataFrame(application_rows(), LOAN_APPLICATIONS),
        spark.createDataFrame(event_rows(), STATUS_EVENTS),
        spark.createDataFrame(PRODUCT_ROWS, LOAN_PRODUCTS),
    )


def write_tables(spark: SparkSession, folder: str, apps=None, events=None, products=None) -> str:
    """Store the raw tables as Parquet under ``folder`` the way the jobs read them."""
    a, e, p = frames(spark)
    for name, df in (
        ("loan_applications", apps if apps is not None else a),
        ("status_events", events if events is not None else e),
        ("loan_products", products if products is not None else p),
    ):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
