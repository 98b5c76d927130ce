"""Stored runs: repeatable refresh, retries from stored trips, reports per batch."""

import tempfile
from dataclasses import replace
from datetime import datetime, timezone

import pytest

from busaudit.plans import refresh
from busaudit.schemas import RUN_HISTORY

from conftest import d, make_tables, ts

LAT = -33.45
STOPS = [-70.65, -70.64, -70.63]
UPLOADED = datetime(2024, 2, 1, tzinfo=timezone.utc)
GOOD, EMPTY, UNKNOWN = "MTT_good", "MTT_empty", "MTT_unknown"


@pytest.fixture
def tables(spark):
    """A batch with one served departure, one without trips and one of an unknown contract."""
    # Between two stops the bus reports from outside every circle.
    times = ("07:58", "08:00", "08:05", "08:10", "08:15", "08:26")
    trip = list(zip(times, (STOPS[0], STOPS[0], -70.645, STOPS[1], -70.635, STOPS[2])))
    pings = [(GOOD, "C1", "V1", ts(f"2024-01-08T{t}:00"), lon, LAT) for t, lon in trip]
    pings += [(EMPTY, "C1", "V1", ts("2024-01-08T08:00:00"), -70.9, LAT)]
    pings += [(UNKNOWN, "C9", "V1", ts("2024-01-08T08:00:00"), -70.9, LAT)]
    return make_tables(
        spark,
        gps_pings=pings,
        checkpoints=[("C1", 1, "A", 0, n, 100.0, lon, LAT) for n, lon in enumerate(STOPS, start=1)],
        timetables=[("C1", 1, "A", 0, 1, hh, 30.0, 5.0, 10.0, 1, 1, 1, 1, 1, 1, 1) for hh in ("08:00:00", "09:00:00")],
        rosters=[("C1", 1, "A", "V1")],
        base_plans=[("C1", d("2024-01-08"), d("2024-01-08"), 1, 1, 1, 1)],
        batch_manifest=[(name, name.lower(), UPLOADED) for name in (GOOD, EMPTY, UNKNOWN)],
    )


@pytest.fixture
def out():
    return refresh.OutputPaths(tempfile.mkdtemp(prefix="stored-"))


def rows(df):
    return sorted(map(str, df.collect()))


def test_refresh_scores_batches_whose_report_failed(spark, tables, out):
    history = [(GOOD, "t", "q", stage, status, "", UPLOADED) for stage, status in [(1, "Success"), (3, "Failure")]]
    given = replace(tables, run_history=spark.createDataFrame(history, RUN_HISTORY))
    outcome = {(r.dataset_name, r.query_id): r.status for r in refresh.refresh(given, out).collect()}
    assert outcome[GOOD, 2] == "Success" and outcome[GOOD, 3] == "Failure"
