"""One hand-worked operating day run through both stages."""

from datetime import datetime, timezone

import pytest

from busaudit import jobs
from busaudit.operators import calendars
from busaudit.plans import stages
from busaudit.plans.stages import indicator_stage, trip_stage
from busaudit.rules import LEGACY

from conftest import d, make_tables, ts

LAT = -33.45
STOPS = {"P1": -70.65, "P2": -70.64, "P3": -70.63}
PINGS = [
    ("08:00", "P1"), ("08:02", "P1"), ("08:10", "P2"), ("08:26", "P3"),
    ("09:15", "P1"), ("09:25", "P2"), ("09:42", "P3"),
    ("12:00", "P1"), ("12:15", "P3"),
    ("14:00", "P1"), ("14:10", "P2"), ("14:21", "P3"),
]


def day_tables(spark):
    gps = [("MTT_C1", "C1", "V1", ts(f"2024-01-08T{t}:00"), STOPS[p], LAT) for t, p in PINGS]
    checkpoints = [("C1", 1, "A", 0, n, 100.0, lon, LAT) for n, lon in enumerate(STOPS.values(), start=1)]
    timetables = [
        ("C1", 1, "A", 0, 1, hh, 30.0, 5.0, 10.0, 1, 1, 1, 1, 1, 1, 1) for hh in ("08:00:00", "09:00:00", "10:00:00")
    ]
    return make_tables(
        spark,
        gps_pings=gps,
        checkpoints=checkpoints,
        timetables=timetables,
        rosters=[("C1", 1, "A", "V1")],
        base_plans=[("C1", d("2024-01-08"), d("2024-01-08"), 1, 1, 1, 1)],
        batch_manifest=[("MTT_C1", "gps_mtt_c1", datetime(2024, 2, 1, tzinfo=timezone.utc))],
    )


@pytest.fixture(scope="module")
def stage(spark):
    return trip_stage(day_tables(spark))


def test_fence_states(stage):
    states = {(r.id_gps, r.n_pc): r.estado_evento for r in stage.states.collect()}
    expected = [1, -1, 11, 11, 11, 11, 11, 11, 11, 11, 11, 11]
    stops = [int(p[1]) for _, p in PINGS]
    assert {(i + 1, stops[i]): s for i, s in enumerate(expected)} == states


def test_four_trips(stage):
    trips = sorted((r.hh_inicio.strftime("%H:%M"), r.hh_fin.strftime("%H:%M"), r.kpi_cumplimiento_pc) for r in stage.trips.collect())
    assert [(a, b) for a, b, _ in trips] == [("08:02", "08:26"), ("09:15", "09:42"), ("12:00", "12:15"), ("14:00", "14:21")]
    assert [c for _, _, c in trips] == pytest.approx([1.0, 1.0, 2 / 3, 1.0])


def test_twelve_passages_one_missed(stage):
    rows = stage.passages.collect()
    assert len(rows) == 12
    missed = [(r.hh_inicio.strftime("%H:%M"), r.n_pc) for r in rows if r.evento_pasada == 0]
    assert missed == [("12:00", 2)]
    for r in rows:
        assert (r.hh_pasada is None) == (r.evento_pasada == 0)


def test_five_indicator_rows(stage):
    rows = indicator_stage(stage).indicators.collect()
    assert len(rows) == 5
    by_key = {(r.hh_control, r.hh_inicio): r for r in rows}
    first = by_key[("08:00:00", "08:02:00")]
    assert (first.kpi_pc, first.kpi_ve, first.kpi_itd) == (1.0, 1.0, 1)
    assert first.kpi_tv == pytest.approx(0.8) and first.kpi_ith == pytest.approx(0.2)
    assert (first.kpi_cumplimiento_mes, first.kpi_cumplimiento_dia, first.kpi_cumplimiento_horario) == (1, 1, 1.0)
    assert first.rn_estado_mes is None
    second = by_key[("09:00:00", "09:15:00")]
    assert second.kpi_tv == pytest.approx(0.9) and second.kpi_ith == pytest.approx(1.5)
    assert second.kpi_cumplimiento_horario == pytest.approx(0.5)
    missed = by_key[("10:00:00", None)]
    assert missed.id_vehiculo is None and missed.kpi_pc is None and missed.kpi_cumplimiento_mes is None
    partial = by_key[(None, "12:00:00")]
    assert partial.kpi_pc == pytest.approx(2 / 3) and partial.kpi_tv == pytest.approx(0.5)
    assert (partial.kpi_ve, partial.kpi_itd, partial.kpi_ith) == (0.0, 1, 0.0)
    assert (partial.kpi_cumplimiento_mes, partial.kpi_cumplimiento_dia, partial.kpi_cumplimiento_horario) == (0, 0, 0.0)
    assert partial.rn_estado_mes == "No cumple Puntos de Control"
    extra = by_key[(None, "14:00:00")]
    assert extra.kpi_tv == pytest.approx(0.7) and (extra.kpi_ve, extra.kpi_ith) == (0.0, 0.0)
    assert (extra.kpi_cumplimiento_mes, extra.kpi_cumplimiento_dia, extra.kpi_cumplimiento_horario) == (1, 1, 1.0)
    assert extra.rn_estado_mes == "No cumple Vehículo"
    assert {r.rn_estado_mes for r in rows} == {r.rn_estado_dia for r in rows} == {r.rn_estado_horario for r in rows}


def test_cumulative_counts(stage):
    from busaudit.operators.reports import cumulative_service

    rows = cumulative_service(indicator_stage(stage).ledger).orderBy("programacion_acumulada", "operacion_acumulada").collect()
    assert [r.programacion_acumulada for r in rows] == [1, 2, 3, 3, 3]
    assert [r.operacion_acumulada for r in rows] == [1, 2, 2, 3, 4]


def plan_of(frame, capsys) -> str:
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out


def test_older_rules_test_pings_against_circles_once(spark, capsys):
    stage = trip_stage(day_tables(spark), rules=LEGACY, validate=False)
    assert "HYPOT" in plan_of(stage.events, capsys).upper()
    assert "HYPOT" not in plan_of(stage.segments, capsys).upper()


def test_corrections_share_one_day_profile(spark, monkeypatch):
    made, profile = [], calendars.service_day_profile
    monkeypatch.setattr(calendars, "service_day_profile", lambda slots: made.append(1) or profile(slots))
    monkeypatch.setattr(stages, "CORRECTIONS", {"distinct_roster": None})
    assert stages.rule_quirk_effects(trip_stage(day_tables(spark))).count() == 1
    assert len(made) == 1


def test_pings_of_pooled_uploads_are_brought_together_once(spark, monkeypatch, capsys):
    given = []
    monkeypatch.setattr(jobs, "_tables", lambda spark, root: day_tables(spark))
    monkeypatch.setattr(jobs, "trip_stage", lambda t, **scope: given.append(t.gps_pings) or trip_stage(t, **scope))
    assert jobs.contract_month_indicators_job(spark, "").count() == 5
    assert "Aggregate" not in plan_of(given[0], capsys)
