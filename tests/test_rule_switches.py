"""Each correction of a production quirk changes its own rule and nothing else."""

from __future__ import annotations

from dataclasses import replace

import pytest
from conftest import d, ts

from busaudit.operators import calendars, geofence
from busaudit.plans.stages import CORRECTIONS, indicator_stage, rule_quirk_effects, trip_stage
from busaudit.rules import PRODUCTION
from busaudit.sources.tables import Tables

ROUTE = "id_pc int, id_servicio string, id_sentido int"


def test_only_ping_in_a_circle_leaves_it(spark):
    rows = [("b", "V", gps, ts("2025-01-01 08:00:00"), 1, "L", 0, n) for gps, n in [(1, 1), (5, 2), (9, 2)]]
    schema = f"dataset_name string, id_vehiculo string, id_gps long, fechahora_local timestamp_ntz, {ROUTE}, n_pc int"
    hits = spark.createDataFrame(rows, schema)
    for switch, only in [(False, 1), (True, 11)]:
        rules = replace(PRODUCTION, lone_ping_exits=switch)
        states = {r.id_gps: r.estado_evento for r in geofence.fence_transitions(hits, rules).collect()}
        assert states == {1: only, 5: 11, 9: 11}
        events = {r.id_gps for r in geofence.passage_runs(hits, rules).collect()}
        assert events == {5, 9} | ({1} if switch else set())


def test_limits_of_timetables_in_force(spark):
    calendar = spark.createDataFrame(
        [("b", "C", d("2025-01-01"), 1, 1, 1, 1), ("b", "C", d("2025-01-02"), 1, 2, 2, 1)],
        "dataset_name string, id_contrato string, fe_fecha date, id_po int, id_it int, id_pc int, id_ve int",
    )
    limits = spark.createDataFrame(
        [("C", 1, "L", 0, 30.0), ("C", 2, "L", 0, 40.0), ("C", 9, "L", 0, 90.0)],
        "id_contrato string, id_it int, id_servicio string, id_sentido int, t_max double",
    )
    for by_plan, expected in [(False, {1: 90.0, 2: 90.0}), (True, {1: 30.0, 2: 40.0})]:
        found = calendars.route_time_limits(calendar, limits, by_plan).collect()
        assert {r.id_pc: r.t_max for r in found} == expected and len(found) == 2


def test_repeated_roster_rows_count_once(spark):
    calendar = spark.createDataFrame(
        [("b", "C", d("2025-01-01"), po, 1, 1, 1) for po in (1, 2)],
        "dataset_name string, id_contrato string, fe_fecha date, id_po int, id_it int, id_pc int, id_ve int",
    )
    roster = spark.createDataFrame(
        [("C", 1, "L", "V1"), ("C", 1, "L", "V1"), ("C", 1, "L", "V2")],
        "id_contrato string, id_ve int, id_servicio string, id_vehiculo string",
    )
    assert calendars.fleet_calendar(calendar, roster).count() == 6
    once = calendars.fleet_calendar(calendar, roster, distinct=True).collect()
    assert sorted(r.id_vehiculo for r in once) == ["V1", "V2"]


@pytest.fixture(scope="module")
def effects(spark, data_dir):
    tables = Tables.load(spark, f"{data_dir}/sf0.001")
    return tables, {(r.dataset_name, r.regla): r for r in rule_quirk_effects(trip_stage(tables)).collect()}


@pytest.mark.parametrize("correction", CORRECTIONS)
def test_shared_steps_give_the_counts_of_a_run_of_its_own(effects, correction):
    tables, found = effects
    stage = trip_stage(tables, rules=replace(PRODUCTION, **{correction: True}))
    stored = stage.trips.groupBy("dataset_name").count().collect()
    rows = indicator_stage(stage).indicators.groupBy("dataset_name").count().collect()
    mine = {name: r for (name, rule), r in found.items() if rule == correction}
    assert {r.dataset_name: r["count"] for r in stored} == {n: r.viajes_corregido for n, r in mine.items() if r.viajes_corregido}
    assert {r.dataset_name: r["count"] for r in rows} == {n: r.indicadores_corregido for n, r in mine.items() if r.indicadores_corregido}
