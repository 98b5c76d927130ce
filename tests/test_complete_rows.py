"""Batches without trips or without a base plan keep their rows."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from busaudit.functions.timeutil import full_hour
from busaudit.operators import matching
from busaudit.plans.stages import indicator_stage, trip_stage

from conftest import d, make_tables, ts

LAT = -33.45
STOPS = [-70.65, -70.64, -70.63]
TRIP = list(zip(("08:00", "08:10", "08:26"), STOPS))


def tables(spark, pings, base_plans=(), exceptions=()):
    return make_tables(
        spark,
        gps_pings=[("B1", "C1", "V1", ts(f"2024-01-08T{t}:00"), lon, LAT) for t, lon in pings],
        checkpoints=[("C1", 1, "A", 0, n, 100.0, lon, LAT) for n, lon in enumerate(STOPS, start=1)],
        timetables=[("C1", 1, "A", 0, 1, hh, 30.0, 5.0, 10.0, 1, 1, 1, 1, 1, 1, 1) for hh in ("08:00:00", "09:00:00")],
        rosters=[("C1", 1, "A", "V1")],
        base_plans=list(base_plans),
        plan_exceptions=list(exceptions),
        batch_manifest=[("B1", "gps_b1", datetime(2024, 2, 1, tzinfo=timezone.utc))],
    )


def test_departures_of_a_batch_without_trips_are_missed(spark):
    plan = [("C1", d("2024-01-08"), d("2024-01-08"), 1, 1, 1, 1)]
    scored = indicator_stage(trip_stage(tables(spark, [("08:00", -70.9)], base_plans=plan)))
    missed = matching.missed_slots(scored.slots, scored.matches).select(F.date_format("hh_control", "HH:mm")).collect()
    assert sorted(r[0] for r in missed) == ["08:00", "09:00"]
    assert scored.ledger.count() == 2
    assert scored.indicators.count() == 0


def test_feed_hours_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        # Clocks in Santiago went from 00:00 to 01:00 that night.
        given = spark.createDataFrame([(ts("2025-09-07T00:30:15"),)], "t timestamp_ntz")
        assert given.select(full_hour("t")).first()[0] == ts("2025-09-07T00:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
