"""Scores, peaks and outcomes against hand-worked rows."""

from __future__ import annotations

import pytest
from conftest import d, ts

from busaudit.operators import fleet, scoring

LEDGER = (
    "dataset_name string, id_contrato string, id_servicio string, id_sentido int, fe_fecha date, id_it_ca long, "
    "id_vehiculo string, id_expedicion long, kpi_pc double, kpi_tv double, kpi_itd int, kpi_ith double"
)


def test_surplus_trips_do_not_replace_departures_of_another_day(spark):
    def slots(day, passing):
        served = [("b", "C", "L", 0, d(f"2025-01-0{day}"), 100 * day + k, "V", 100 * day + k, 1.0, 0.5, 1, 0.0) for k in range(passing)]
        missed = [("b", "C", "L", 0, d(f"2025-01-0{day}"), 100 * day + k, None, None, None, None, None, None) for k in range(passing, 10)]
        return served + missed

    extra = [("b", "C", "L", 0, d("2025-01-01"), None, "V", 900 + k, 1.0, 0.5, 1, 0.0) for k in range(2)]
    # A roster that lists a bus twice repeats its row.
    rows = slots(1, 10) + slots(2, 7) + extra + extra[:1] + slots(1, 1)[:1]
    (row,) = scoring.capped_compliance(spark.createDataFrame(rows, LEDGER)).collect()
    assert (row.programadas, row.logradas_mes, row.logradas_dia, row.logradas_horario, row.sobreoferta) == (20, 19, 17, 17.0, 2)
    assert (row.cumplimiento_mes, row.cumplimiento_dia) == (0.95, 0.85)
    (row,) = scoring.capped_compliance(spark.createDataFrame(extra, LEDGER)).collect()
    assert (row.programadas, row.logradas_mes, row.cumplimiento_mes) == (0, 0, None)


def test_an_unauthorised_bus_earns_nothing(spark):
    columns = (
        "dataset_name string, id_servicio string, id_sentido int, fe_fecha date, hh_control string, id_vehiculo string, hh_inicio string, "
        "kpi_ve double, kpi_cumplimiento_mes int, kpi_cumplimiento_dia int, kpi_cumplimiento_horario double"
    )
    given = [(1.0, 1, 0, 0.5), (0.0, 1, 1, 0.5), (None, None, None, None)]
    rows = [("b", "L", 0, d("2025-01-01"), str(k), "V", "", *values) for k, values in enumerate(given)]
    found = {r.hh_control: tuple(r[-3:]) for r in scoring.vehicle_weighted_scores(spark.createDataFrame(rows, columns)).collect()}
    assert found == {"0": (1.0, 0.0, 0.5), "1": (0.0, 0.0, 0.0), "2": (None, None, None)}


def test_buses_needed_and_driving_at_once(spark):
    day = "2025-01-01"
    scope = spark.createDataFrame([("b", "C", d(day), d("2025-01-03"))], "dataset_name string, id_contrato string, fe_ini date, fe_fin date")
    times = [("08:00", 30.0), ("08:10", 20.0), ("08:10", 30.0), ("08:30", 30.0), ("23:50", 30.0), ("09:00", None), ("07:00", 0.0)]
    slots = spark.createDataFrame(
        [("b", "L", 0, ts(f"{day} {at}:00"), t_max, 1) for at, t_max in times] + [("b", "L", 0, ts(f"{day} 08:11:00"), 30.0, 0)],
        "dataset_name string, id_servicio string, id_sentido int, hh_control timestamp_ntz, t_max double, operacion_programada int",
    )
    driven = [("V1", "08:00", "08:30"), ("V1", "08:20", "08:50"), ("V2", "08:30", "09:00"), ("V3", "09:00", "09:10"), ("v1", "08:40", "08:45")]
    trips = spark.createDataFrame(
        [("b", v, ts(f"{day} {a}:00"), ts(f"{day} {z}:00")) for v, a, z in driven],
        "dataset_name string, id_vehiculo string, hh_inicio timestamp_ntz, hh_fin timestamp_ntz",
    )
    allowed = spark.createDataFrame([("b", d(day), v) for v in ("V1", "V1", "V2", None)], "dataset_name string, fe_fecha date, id_vehiculo string")
    rows = {r.fe_fecha: tuple(r[2:]) for r in fleet.peak_fleet(scope, slots, trips, allowed).collect()}
    assert rows == {
        d(day): (2, ts(f"{day} 08:10:00"), 3, ts(f"{day} 08:40:00"), 2),
        d("2025-01-02"): (1, ts("2025-01-02 00:00:00"), 0, None, 0),
        d("2025-01-03"): (0, None, 0, None, 0),
    }
