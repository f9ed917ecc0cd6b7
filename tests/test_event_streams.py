"""Streams with a watermark: late events, state that is let go, and restarts."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerline.streaming import (
    current_hourly_sales,
    late_purchases,
    stream_hourly_sales,
    stream_signup_conversion,
    write_heartbeat,
)
from ledgerline.tables import EVENTS, read_table


def event(i, time, user=1, kind="purchase", value=1.0):
    return (i, time and dt.datetime.fromisoformat(f"2024-03-31 {time}"), user, kind, value, None)


def arrive(spark, rows, folder):
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(str(folder))


@pytest.fixture
def berlin(spark):
    """A session zone whose clocks skip the hour from 02:00 on 2024-03-31."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_late_purchases_are_reported_and_still_counted(spark, tmp_path, berlin):
    folders = [str(tmp_path / name) for name in ("in", "out", "state")]
    waves = [
        [event(1, "01:59:59"), event(2, "02:30:00", value=None), event(3, None), event(4, "04:00:00.001", kind="view")],
        # The watermark is 02:00:00.001 now: the hour from 01:00 is closed, that from 02:00 open.
        [event(5, "02:00:00", value=2.0), event(6, "01:00:00", user=None, value=None), event(6, "01:10:00", value=float("nan"))],
        [event(7, "09:00:00", kind=None)],
        [event(2**60 + 1, "02:59:59", value=0.5)],
    ]
    for wave in waves:
        arrive(spark, wave, folders[0])
        stream_hourly_sales(spark, *folders).awaitTermination()
    at = lambda hour: dt.datetime(2024, 3, 31, hour)
    got = {r.hour: (r.purchases, str(r.total_value), r.late_purchases) for r in current_hourly_sales(spark, folders[1]).collect()}
    assert got == {at(1): (3, "nan", 2), at(2): (3, "2.5", 1)}
    assert sorted(r.event_id for r in late_purchases(spark, folders[1]).collect()) == [6, 6, 2**60 + 1]


def test_closed_hours_leave_the_state(spark, tmp_path):
    folders = [str(tmp_path / name) for name in ("in", "out", "state")]
    arrive(spark, [event(h, f"{h:02}:30:00") for h in range(20)], folders[0])
    query = stream_hourly_sales(spark, *folders, parts=1)
    query.awaitTermination()
    arrive(spark, [event(21, "19:40:00")], folders[0])
    query = stream_hourly_sales(spark, *folders, parts=1)
    query.awaitTermination()
    rows = [sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress if p["stateOperators"]]
    # Hours from 17:00 on are open: a total and its timers (by key and by time) each.
    assert 3 <= rows[-1] <= 3 * 3


def expected_conversion(rows):
    bought = defaultdict(list)
    for r in rows:
        if r.event_type == "purchase" and r.ts and r.user_id is not None:
            bought[r.user_id].append(r.ts)
    out = []
    for r in rows:
        if r.event_type == "signup":
            times = [t for t in bought[r.user_id] if r.ts and r.ts <= t <= r.ts + dt.timedelta(hours=168)]
            out.append((r.event_id, r.user_id, r.ts, len(times), min(times, default=None)))
    return sorted(out, key=str)


def test_signup_conversion_matches_a_plain_loop(spark, data_dir, tmp_path, berlin):
    """Purchases arrive first, then signups; the stream stops and resumes in between."""
    events = read_table(spark, data_dir, "events")
    signups, purchases, out, state = [str(tmp_path / name) for name in ("signups", "purchases", "out", "state")]
    early, late = "coalesce(ts < '2024-01-15', true)", "ts >= '2024-01-15'"
    steps = [[(purchases, "purchase", early)], [(signups, "signup", early), (purchases, "purchase", late)], [(signups, "signup", late)]]
    arrive(spark, [], signups)
    for step in steps:
        for folder, kind, when in step:
            events.where(f"event_type = '{kind}' AND {when}").write.mode("append").parquet(folder)
        stream_signup_conversion(spark, signups, purchases, out, state).awaitTermination()
    reported = spark.read.parquet(out).count()
    for folder in (signups, purchases):
        write_heartbeat(spark, folder, dt.datetime(2024, 3, 1))
    stream_signup_conversion(spark, signups, purchases, out, state).awaitTermination()
    got = spark.read.parquet(out).collect()
    assert sorted(map(tuple, got), key=str) == expected_conversion(events.collect())
    assert 0 < reported < len(got)


def test_signups_at_the_edges_of_their_week(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    rows = [(i, day + dt.timedelta(hours=h), 7, kind, None, None) for i, (kind, h) in enumerate(
        [("signup", 1), ("signup", 1), ("purchase", 0.999), ("purchase", 1), ("purchase", 169), ("purchase", 169.001)]
    )] + [(9, day, None, "signup", None, None), (10, day, None, "purchase", None, None), (0, day + dt.timedelta(hours=1), 7, "signup", None, None)]
    folder, out, state = [str(tmp_path / name) for name in ("in", "out", "state")]
    arrive(spark, random.Random(3).sample(rows, len(rows)), folder)
    write_heartbeat(spark, folder, dt.datetime(2024, 3, 1))
    stream_signup_conversion(spark, folder, folder, out, state).awaitTermination()
    got = sorted((r.event_id, r.purchases, str(r.first_purchase)) for r in spark.read.parquet(out).collect())
    assert got == [(0, 2, "2024-01-01 01:00:00")] * 2 + [(1, 2, "2024-01-01 01:00:00"), (9, 0, "None")]


def test_a_busy_user_costs_its_events_not_their_pairs(spark, tmp_path):
    """A signup and a purchase of the same user every second: 800 million pairs."""
    seconds = 40_000
    folder, out, state = [str(tmp_path / name) for name in ("in", "out", "state")]
    events = ["id AS event_id", "timestampadd(SECOND, id, TIMESTAMP_NTZ'2024-01-01 00:00:00') AS ts", "7L AS user_id"]
    for kind in ("signup", "purchase"):
        rows = spark.range(seconds).selectExpr(*events, f"'{kind}' AS event_type", "1D AS value", "'' AS props")
        rows.write.mode("append").parquet(folder)
    write_heartbeat(spark, folder, dt.datetime(2024, 3, 1))
    query = stream_signup_conversion(spark, folder, folder, out, state)
    try:
        assert query.awaitTermination(120)
    finally:
        query.stop()
    got = spark.read.parquet(out)
    assert got.count() == seconds
    assert got.where(f"purchases = {seconds} - event_id AND first_purchase = signup_ts").count() == seconds
