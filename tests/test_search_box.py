"""Suggestions and rescued searches, the intake of the log and the forecast, on hand-made rows."""

import datetime as dt
import tempfile
from collections import Counter

import numpy as np

from helpers import search, table
from recount import Recount, same_rows
from searchlens.plans import forecast, intake, local_usage
from searchlens.sources.tables import scan_table

NOON = dt.datetime(2024, 1, 10, 12, 0)


def test_intake_splits_the_log(spark, odd_dir):
    first, last = dt.date(2023, 11, 1), dt.date(2024, 1, 20)
    log = scan_table(spark, odd_dir, "search_events")
    rows = Counter(tuple(r) for r in log.collect())
    report = intake.search_log_intake(log, tempfile.mkdtemp(prefix="run-", dir="/tmp"), first, last)
    time = log.columns.index("search_event_start_timestamp")
    accepted = [r for r in rows if first <= r[time].date() <= last]
    same_rows(spark.table(intake.CLEAN_LOG).select(log.columns), accepted)
    same_rows(spark.table(intake.QUARANTINE), [(*r, "too_early" if r[time].date() < first else "in_future") for r in rows if r not in set(accepted)])
    days = {}
    for r, n in rows.items():
        one = days.setdefault(r[time].date(), [0, 0, 0])
        one[0 if first <= r[time].date() <= last else 1] += 1
        one[2] += n - 1
    assert sum(one[2] for one in days.values()) > 0
    same_rows(report, [(day, *one) for day, one in days.items()])


def test_local_days_across_zones_and_clock_changes(spark):
    zones = [("east", "Pacific/Kiritimati"), ("west", "Pacific/Pago_Pago"), ("azores", "Atlantic/Azores"), ("none", "Nowhere/Town"), ("null", None)]
    days = [dt.date(2024, 3, 30), dt.date(2024, 3, 31), dt.date(2024, 4, 1)]
    visits = [{"event_date": d, "device_id": "d1", "submarket_name": m} for m, _ in zones + [(None, None)] for d in days]
    searches = [search(session_id=f"s{h}", search_event_start_timestamp=dt.datetime(2024, 3, 29) + dt.timedelta(hours=h)) for h in range(96)]
    orders = [{"conversion_event_time": dt.datetime(2024, 3, 31, h), "device_id": "d1", "conversion_event_session_id": f"s{h}", "store_id": 7,
               "product_feature": "Core Search", "conversion_event_label": "checkout_success"} for h in range(24)]
    rows = {"visitors": visits, "search_events": searches, "districts": [], "attributions": orders, "usage_archive": [],
            "vertical_stores": [{"store_id": 7, "business_line": "Pets"}],
            "submarket_time_zones": [{"submarket_name": m, "time_zone": z} for m, z in zones]}
    made = {n: table(spark, n, r) for n, r in rows.items()}
    recount = Recount(**{n: [r.asDict() for r in df.collect()] for n, df in made.items()})
    found = local_usage.usage_rate_local_day(*(made[n] for n in (
        "visitors", "search_events", "districts", "attributions", "vertical_stores", "usage_archive", "submarket_time_zones")))
    same_rows(found, recount.local_usage())
    assert found.where("submarket_name = 'azores' and dte = '2024-03-31'").first()["search_sessions"] == 23
