"""Edge cases of the individual operators on small frames built here."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from busaudit.operators import calendars, geofence, matching, scoring
from busaudit.rules import PRODUCTION
from busaudit.schemas import INPUT_SCHEMAS

from conftest import d, ts

EVENT_SCHEMA = "dataset_name string, id_vehiculo string, id_gps long, fechahora_local timestamp_ntz, id_pc int, id_servicio string, id_sentido int, n_pc int"
T0 = datetime(2025, 1, 6, 8, 0)


def events(spark, rows):
    """rows: (id_gps, n_pc) or (id_gps, n_pc, line) on one vehicle."""
    data = []
    for r in rows:
        gid, n = r[0], r[1]
        line = r[2] if len(r) > 2 else "A"
        data.append(("B1", "V1", gid, T0 + timedelta(minutes=gid), 1, line, 0, n))
    return spark.createDataFrame(data, EVENT_SCHEMA)


def test_fence_transitions_runs(spark):
    states = geofence.fence_transitions(events(spark, [(i, 2) for i in (1, 2, 3, 7, 10, 11)]))
    assert [r.estado_evento for r in states.orderBy("id_gps").collect()] == [1, 0, -1, 11, 1, -1]


@pytest.mark.parametrize("ids,expected", [((5,), [1]), ((5, 9), [11, 11])])
def test_fence_transitions_lone_hits(spark, ids, expected):
    states = geofence.fence_transitions(events(spark, [(i, 3) for i in ids]))
    assert [r.estado_evento for r in states.orderBy("id_gps").collect()] == expected


def test_debounce_keeps_last_origin_and_first_elsewhere(spark):
    kept = geofence.debounce_events(events(spark, [(2, 1), (5, 1), (8, 2), (11, 2), (14, 3)]))
    assert [r.id_gps for r in kept.orderBy("id_gps").collect()] == [5, 8, 14]


def terminals(spark, max_pc):
    return spark.createDataFrame([("B1", 1, "A", 0, max_pc)], "dataset_name string, id_pc int, id_servicio string, id_sentido int, max_pc int")


TRIP_SCHEMA = "dataset_name string, dataset_table_name string, id_contrato string, id_expedicion long, id_pc int, id_vehiculo string, id_servicio string, id_sentido int, hh_inicio timestamp_ntz, hh_fin timestamp_ntz, kpi_cumplimiento_pc double, basura int"


def trip_rows(spark, rows):
    data = [("B1", "t", "C1", i, 1, "V1", "A", 0, ts(a), ts(b), cov, bad) for i, (a, b, cov, bad) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, TRIP_SCHEMA)


SLOT_SCHEMA = "dataset_name string, id_it_ca long, id_contrato string, fe_fecha date, id_po int, id_it int, id_pc int, id_servicio string, id_sentido int, n_pc int, hh_control timestamp_ntz, t_max double, adelanto double, atraso double, operacion_programada int"


def slots(spark, times, early=5.0, late=10.0):
    data = [("B1", i, "C1", d("2025-01-06"), 1, 1, 1, "A", 0, 1, ts(f"2025-01-06T{t}"), 40.0, early, late, 1) for i, t in enumerate(times, start=1)]
    return spark.createDataFrame(data, SLOT_SCHEMA)


def complete_trips(spark, starts):
    return trip_rows(spark, [(f"2025-01-06T{s}", f"2025-01-06T{s}", 1.0, 0) for s in starts]).drop("basura")


def test_match_band_inclusive(spark):
    pairs = matching.match_candidates(slots(spark, ["08:00:00"]), complete_trips(spark, ["07:44:59", "07:45:00", "08:30:00", "08:30:01"]))
    assert sorted(r.hh_inicio.strftime("%H:%M:%S") for r in pairs.collect()) == ["07:45:00", "08:30:00"]


def test_match_schedule_four_rounds(spark):
    s = slots(spark, [f"08:0{i}:00" for i in range(5)])
    t = complete_trips(spark, [f"08:1{i}:00" for i in range(5)])
    m = matching.match_schedule(matching.match_candidates(s, t))
    got = sorted((r.hh_control.strftime("%H:%M"), r.hh_inicio.strftime("%H:%M"), r.ronda) for r in m.collect())
    assert got == [("08:01", "08:13", 4), ("08:02", "08:12", 3), ("08:03", "08:11", 2), ("08:04", "08:10", 1)]
    one_pass = matching.nearest_trip_per_slot(matching.match_candidates(s, t)).collect()
    assert {r.hh_inicio.strftime("%H:%M") for r in one_pass} == {"08:10"}


def test_timetable_score_curve(spark):
    rows = [("V1", 1.0, 0.5, x) for x in (-2.0, -1.5, -1.0, 1.0, 1.25, 2.0)]
    df = spark.createDataFrame(rows, "id_vehiculo string, kpi_pc double, kpi_tv double, kpi_ith double")
    assert [r.s for r in df.select(scoring.score_timetable().alias("s")).collect()] == [0.0, 0.5, 1.0, 1.0, 0.75, 0.0]


def scope_of(spark, rows):
    return spark.createDataFrame(rows, "dataset_name string, id_contrato string, fe_ini date, fe_fin date")


def test_exceptions_replace_base_days(spark):
    scope = scope_of(spark, [("B1", "C1", d("2024-01-01"), d("2024-01-31"))])
    po = spark.createDataFrame([("C1", d("2024-01-01"), d("2024-01-03"), 1, 1, 1, 1)], "id_contrato string, fecha_inicio date, fecha_fin date, id_po int, id_it int, id_pc int, id_ve int")
    poe = spark.createDataFrame([("C1", d("2024-01-02"), 9, 2, 1, 1), ("C1", d("2024-01-05"), 9, 2, 1, 1)], "id_contrato string, fecha date, id_po int, id_it int, id_pc int, id_ve int")
    cal = calendars.effective_calendar(calendars.base_calendar(po, scope), poe, scope)
    got = sorted((r.fe_fecha.day, r.id_po) for r in cal.collect())
    assert got == [(1, 1), (2, 9), (3, 1), (5, 9)]


def test_time_limit_uses_all_timetable_versions(spark):
    cal = spark.createDataFrame([("B1", "C1", d("2024-01-01"), 1, 1, 1, 1)], "dataset_name string, id_contrato string, fe_fecha date, id_po int, id_it int, id_pc int, id_ve int")
    it = spark.createDataFrame(
        [("C1", 1, "A", 0, 1, "08:00:00", 30.0, 5.0, 10.0, 1, 1, 1, 1, 1, 1, 1), ("C1", 2, "A", 0, 1, "08:00:00", 90.0, 5.0, 10.0, 1, 1, 1, 1, 1, 1, 1)],
        "id_contrato string, id_it int, id_servicio string, id_sentido int, n_pc int, hh_control string, t_max double, adelanto double, atraso double, lun int, mar int, mie int, jue int, vie int, sab int, dom int",
    )
    assert calendars.route_time_limits(cal, it).collect()[0].t_max == 90.0


@pytest.mark.parametrize(
    "flags,expected",
    [([(1, 30.0), (1, 40.0), (0, 90.0)], (1, 40.0)), ([(1, 30.0), (None, 20.0)], (None, 20.0))],
)
def test_service_day_profile(spark, flags, expected):
    rows = [("B1", d("2025-01-06"), 1, "A", 0, f, t) for f, t in flags]
    df = spark.createDataFrame(rows, "dataset_name string, fe_fecha date, id_pc int, id_servicio string, id_sentido int, operacion_programada int, t_max double")
    r = calendars.service_day_profile(df).collect()[0]
    assert (r.operacion_programada, r.t_max) == expected


RUN_SCHEMA = "dataset_name string, id_vehiculo string, id_gps long, n_copias long, fechahora_local timestamp_ntz, id_pc int, id_servicio string, id_sentido int, n_pc int"


def random_runs(seed):
    """Made-up in-circle runs of repeated pings at three checkpoints of one route."""
    import random

    rng = random.Random(seed)
    rows, gid = [], 1
    for _ in range(60):
        gid += rng.choice([0, 0, 1, 2, 5])
        k = rng.choice([1, 1, 1, 2, 3, 7])
        n = rng.choice([1, 2, 3])
        rows.append(("B1", "V1", gid, k, T0 + timedelta(minutes=gid), 1, "A", 0, n))
        gid += k
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_runs_give_the_same_states_and_events_as_single_pings(spark, seed):
    runs = spark.createDataFrame(random_runs(seed), RUN_SCHEMA)
    pings = geofence.expand_runs(runs)
    assert pings.count() == sum(r[3] for r in random_runs(seed))
    by_run = geofence.fence_transitions(runs).collect()
    by_ping = geofence.fence_transitions(pings).collect()
    assert sorted(map(tuple, by_run)) == sorted(map(tuple, by_ping))
    events_by_run = geofence.passage_runs(runs).collect()
    events_by_ping = geofence.passage_events(geofence.fence_transitions(pings)).collect()
    assert sorted(map(tuple, events_by_run)) == sorted(map(tuple, events_by_ping))
    dwell_by_run = geofence.checkpoint_dwell_times(runs).collect()
    dwell_by_ping = geofence.checkpoint_dwell_times(pings).collect()
    assert sorted(map(tuple, dwell_by_run)) == sorted(map(tuple, dwell_by_ping))


def test_repeated_pings_take_consecutive_numbers(spark):
    # Made-up feed: one ping repeated four times, a ping without position twice.
    t = datetime(2025, 1, 6, 8, 0)
    rows = [("B1", "V1", t, 1.0, 2.0)] * 4 + [("B1", "V1", t, 0.5, 2.0), ("B1", "V1", t, None, None), ("B1", "V1", t, None, None)]
    rows += [("B1", "V1", t + timedelta(days=1), 1.0, 2.0)] * 2 + [("B1", "V2", t, 1.0, 2.0)]
    gps = spark.createDataFrame(rows, "dataset_name string, id_vehiculo string, fechahora_local timestamp_ntz, lon double, lat double")
    gps = gps.withColumn("fe_fecha", F.to_date("fechahora_local"))
    got = sorted((r.id_vehiculo, r.id_gps, r.lon) for r in geofence.sequence_pings(gps).collect())
    assert got == [
        ("V1", 1, 0.5), ("V1", 2, 1.0), ("V1", 3, 1.0), ("V1", 4, 1.0), ("V1", 5, 1.0),
        ("V1", 6, None), ("V1", 7, None), ("V1", 8, 1.0), ("V1", 9, 1.0), ("V2", 1, 1.0),
    ]


def test_pings_are_grouped_and_shuffled_once(spark, capsys):
    gps = "dataset_name string, id_vehiculo string, fechahora_local timestamp_ntz, fe_fecha date, lon double, lat double"
    geofence.ping_runs(spark.createDataFrame([("B1", "V1", T0, T0.date(), -70.6, -33.4)], gps)).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("lon#" in line for line in shuffles) == 1


def test_a_small_timetable_is_expanded_by_all_tasks(spark, capsys):
    days = [("B1", "C1", d("2025-01-06"), 1, 1, 1, 1)]
    calendar = spark.createDataFrame(days, "dataset_name string, id_contrato string, fe_fecha date, id_po int, id_it int, id_pc int, id_ve int")
    row = ("C1", 1, "A", 0, 1, "08:00:00", 60.0, 5.0, 5.0, *[1] * 7)
    calendars.timetable_calendar(calendar, spark.createDataFrame([row], INPUT_SCHEMAS["timetables"])).explain()
    # Spark merges the tasks of a small shuffle unless their number was asked for.
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_departures_are_listed_once_to_number_them(spark, capsys):
    days = [("B1", "C1", d("2025-01-06"), 1, 1, 1, 1), ("B1", "C1", d("2025-01-07"), 1, 1, 1, 1)]
    calendar = spark.createDataFrame(days, "dataset_name string, id_contrato string, fe_fecha date, id_po int, id_it int, id_pc int, id_ve int")
    rows = [("C1", 1, "A", 0, 1, t, 60.0, 5.0, 5.0, *[1] * 7) for t in ("24:10:00", "08:00:00", None)]
    slots = calendars.timetable_calendar(calendar, spark.createDataFrame(rows, INPUT_SCHEMAS["timetables"]))
    times = [ts("2025-01-06 08:00:00"), ts("2025-01-07 00:10:00"), None, ts("2025-01-07 08:00:00"), ts("2025-01-08 00:10:00"), None]
    assert [(r.id_it_ca, r.hh_control) for r in slots.orderBy("id_it_ca").collect()] == list(enumerate(times, 1))
    slots.explain()
    assert capsys.readouterr().out.count("Window [row_number()") == 1
