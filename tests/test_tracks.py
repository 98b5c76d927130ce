"""Kilometres, detours, waiting times and evidence against brute force."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest
from conftest import make_tables, ts
from pyspark.sql import functions as F

from busaudit import jobs
from busaudit.operators import batches, evidence, geofence, matching, reports, tracks
from busaudit.plans.stages import IndicatorStage, indicator_stage, trip_stage
from busaudit.schemas import INDICATOR_COLUMNS
from busaudit.sources.tables import Tables, project_gps

TRIP = ("dataset_name", "id_vehiculo", "id_expedicion")
ROUTE = ("id_pc", "id_servicio", "id_sentido")


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables.load(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def stage(tables):
    return trip_stage(tables, validate=False)


@pytest.fixture(scope="module")
def pings(tables):
    """Every ping in order, by batch and vehicle."""
    found = collections.defaultdict(list)
    rows = geofence.sequence_pings(project_gps(tables.gps_pings)).orderBy("id_gps").collect()
    for r in rows:
        if r.lon is not None and r.lat is not None and (r.lon, r.lat) != (0, 0):
            found[r.dataset_name, r.id_vehiculo].append(r)
    return found


def metres(lon1, lat1, lon2, lat2):
    """Distance on the ellipsoid through earth-centred coordinates: the chord, bent to its arc."""
    a, e2 = 6378137.0, 0.00669437999014

    def point(lon, lat):
        lon, lat = np.radians(lon), np.radians(lat)
        n = a / np.sqrt(1 - e2 * np.sin(lat) ** 2)
        return np.array([n * np.cos(lat) * np.cos(lon), n * np.cos(lat) * np.sin(lon), n * (1 - e2) * np.sin(lat)])

    here = point(np.zeros_like(lon2) + lon1, np.zeros_like(lat2) + lat1)
    chord = np.sqrt(((here - point(lon2, lat2)) ** 2).sum(axis=0))
    return 2 * 6371000 * np.arcsin(chord / (2 * 6371000))


def test_kilometres_match_a_walk_over_every_leg(tables, stage, pings):
    trips = collections.defaultdict(list)
    for t in stage.stored.collect():
        trips[t.dataset_name, t.id_vehiculo].append((t.hh_inicio, t.hh_fin))
    expected = collections.defaultdict(lambda: [0.0, 0.0, 0])
    for vehicle, rows in pings.items():
        for one, two in zip(rows, rows[1:]):
            totals = expected[*vehicle, one.fe_fecha]
            length = float(metres(one.lon, one.lat, two.lon, two.lat))
            if length > 35 * (two.fechahora_local - one.fechahora_local).total_seconds():
                totals[2] += 1
            else:
                on_trip = any(s <= one.fechahora_local and two.fechahora_local <= e for s, e in trips[vehicle])
                totals[0 if on_trip else 1] += length / 1000
    found = tracks.vehicle_kilometres(geofence.ping_runs(project_gps(tables.gps_pings)), stage.stored).collect()
    assert {tuple(r[:3]) for r in found} == set(expected)
    for r in found:
        assert tuple(r[3:]) == pytest.approx(expected[tuple(r[:3])], abs=1e-3)
    assert any(r.km_en_viaje for r in found) and any(r.tramos_descartados for r in found)


def test_detours_match_distances_to_sampled_lines(tables, stage, pings):
    limit = 60.0
    lines = tracks.route_lines(stage.calendar, tables.checkpoints)
    routes = {tuple(r[:4]): r.linea for r in lines.collect()}
    visits = collections.defaultdict(list)
    for v in stage.visits.collect():
        visits[tuple(v[c] for c in TRIP)].append((v.id_gps, v.n_pc))
    expected = {}
    share = np.linspace(0, 1, 400)
    for t in stage.trips.collect():
        line = routes[t.dataset_name, *(t[c] for c in ROUTE)]
        lon = np.concatenate([a.lon + share * (b.lon - a.lon) for a, b in zip(line, line[1:])])
        lat = np.concatenate([a.lat + share * (b.lat - a.lat) for a, b in zip(line, line[1:])])
        run = []
        rows = [p for p in pings[t.dataset_name, t.id_vehiculo] if t.hh_inicio <= p.fechahora_local <= t.hh_fin]
        for p in [*rows, None]:
            if p is not None:
                away = float(metres(p.lon, p.lat, lon, lat).min())
                inside = any(metres(p.lon, p.lat, c.lon, c.lat) <= c.radio for c in line)
                assert inside or abs(away - limit) > 0.5, "a ping on the limit has no certain answer"
            if p is not None and not inside and away > limit:
                run.append((p, away))
            elif run:
                first = run[0][0]
                passed = visits[tuple(t[c] for c in TRIP)]
                before = max(((g, n) for g, n in passed if g < first.id_gps), default=(0, None))[1]
                after = min(((g, n) for g, n in passed if g > first.id_gps), default=(0, None))[1]
                values = (first.fechahora_local, run[-1][0].fechahora_local, len(run), before, after)
                expected[*(t[c] for c in TRIP), first.id_gps] = (values, max(a for _, a in run))
                run = []
    found = tracks.route_deviations(stage.pings, stage.trips, stage.visits, lines, limit).collect()
    assert {(*(r[c] for c in TRIP), r.primer_id_gps) for r in found} == set(expected) and found
    for r in found:
        values, away = expected[*(r[c] for c in TRIP), r.primer_id_gps]
        assert (r.desde, r.hasta, r.pings, r.n_pc_antes, r.n_pc_despues) == values
        assert r.metros_max == pytest.approx(away, abs=0.5)


def test_skipped_checkpoints_match_sampled_ways(tables, stage, pings):
    lines = tracks.route_lines(stage.calendar, tables.checkpoints)
    routes = {tuple(r[:4]): {c.n_pc: c for c in r.linea} for r in lines.collect()}
    trips = collections.defaultdict(dict)
    for p in stage.passages.collect():
        trips[*(p[c] for c in (*TRIP, *ROUTE))][p.n_pc] = p.hh_pasada
    share = np.linspace(0, 1, 400)
    expected = {}
    for key, passed in trips.items():
        for n in (n for n, at in passed.items() if at is None):
            before = max((k for k, at in passed.items() if at and k < n), default=None)
            after = min((k for k, at in passed.items() if at and k > n), default=None)
            if before is None or after is None:
                continue
            start, end = sorted((passed[before], passed[after]))
            way = [p for p in pings[key[:2]] if start <= p.fechahora_local <= end]
            c = routes[key[0], *key[3:]][n]
            inside = min(float(metres(p.lon, p.lat, c.lon, c.lat)) for p in way) <= c.radio
            near = min(
                float(metres(c.lon, c.lat, a.lon + share * (b.lon - a.lon), a.lat + share * (b.lat - a.lat)).min())
                for a, b in zip(way, way[1:] or way)
            )
            gap = max(((b.fechahora_local - a.fechahora_local).total_seconds() for a, b in zip(way, way[1:])), default=0)
            cause = "dentro" if inside else "entre pings" if near <= c.radio else "fuera"
            expected[*key[:3], n] = (before, after, cause, gap, near - c.radio if cause == "fuera" else 0)
    found = tracks.skipped_checkpoint_evidence(stage.pings, stage.passages, lines).collect()
    assert {(*(r[c] for c in TRIP), r.n_pc) for r in found} == set(expected) and found
    for r in found:
        before, after, cause, gap, away = expected[*(r[c] for c in TRIP), r.n_pc]
        assert (r.n_pc_antes, r.n_pc_despues, r.causa, r.hueco_s) == (before, after, cause, gap)
        assert r.metros_fuera == pytest.approx(away, abs=1, rel=0.01)


def test_evidence_is_the_nearest_trace(stage):
    scored = IndicatorStage(stage.tables, stage.stored, stage.all_batches, stage.rules)
    missed = matching.missed_slots(scored.slots, scored.matches)
    traces = evidence.departure_traces(stage.rejected, stage.stored, scored.matches)
    by_day = collections.defaultdict(list)
    used = {tuple(m[c] for c in TRIP) for m in scored.matches.collect()}
    reasons = {tuple(r[c] for c in TRIP): r.motivo for r in stage.rejected.collect()}
    for t in stage.flagged.collect():
        key = tuple(t[c] for c in TRIP)
        if key not in used:
            by_day[t.dataset_name, *(t[c] for c in ROUTE), t.hh_inicio.date()].append(t)
    found = {(r.dataset_name, r.id_it_ca): r for r in evidence.missed_departure_evidence(missed, traces).collect()}
    slots = missed.collect()
    assert len(found) == len(slots)
    for s in slots:
        near = min(
            by_day[s.dataset_name, *(s[c] for c in ROUTE), s.fe_fecha],
            key=lambda t: (abs(t.hh_inicio - s.hh_control), t.hh_inicio, t.id_vehiculo, t.id_expedicion),
            default=None,
        )
        row = found[s.dataset_name, s.id_it_ca]
        if near is None:
            assert row.causa == "sin rastro" and row.id_vehiculo is None and row.desfase_min is None
            continue
        reason = reasons.get(tuple(near[c] for c in TRIP))
        cause = "rechazada" if reason else "incompleta" if near.kpi_cumplimiento_pc < 1 else "sin asignar"
        assert (row.causa, row.motivo, row.id_vehiculo, row.id_expedicion) == (cause, reason, near.id_vehiculo, near.id_expedicion)
        assert row.desfase_min == pytest.approx((near.hh_inicio - s.hh_control).total_seconds() / 60)
    assert {r.causa for r in found.values()} >= {"sin rastro", "rechazada"}


def test_equally_near_traces_give_the_earlier_start(spark):
    route = ("b", 1, "L", 0)
    missed = spark.createDataFrame(
        [(*route, ts("2025-01-01 08:00:00").date(), 1, "C", ts("2025-01-01 08:00:00"))],
        "dataset_name string, id_pc int, id_servicio string, id_sentido int, fe_fecha date, id_it_ca long, id_contrato string, hh_control timestamp_ntz",
    )
    starts = [("Z", 1, "08:10"), ("B", 2, "07:50"), ("A", 3, "07:50"), ("A", 1, "08:10"), ("C", 1, "09:00")]
    traces = spark.createDataFrame(
        [(*route, plate, trip, ts(f"2025-01-01 {at}:00"), 1.0, None) for plate, trip, at in starts],
        "dataset_name string, id_pc int, id_servicio string, id_sentido int, id_vehiculo string, id_expedicion long, hh_inicio timestamp_ntz, kpi_cumplimiento_pc double, motivo string",
    )
    row = evidence.missed_departure_evidence(missed, traces).first()
    assert (row.id_vehiculo, row.id_expedicion, row.desfase_min, row.causa) == ("A", 3, -10.0, "sin asignar")


def test_uneven_departures_cost_waiting_time(spark):
    route = ("b", 1, "L", 0)
    day = ts("2025-01-01 00:00:00").date()
    slots = spark.createDataFrame(
        [(*route, day, ts(f"2025-01-01 {at}:00"), flag) for at, flag in [("08:00", 1), ("08:15", 1), ("08:15", 1), ("08:20", 0), ("08:30", 1)]],
        "dataset_name string, id_pc int, id_servicio string, id_sentido int, fe_fecha date, hh_control timestamp_ntz, operacion_programada int",
    )
    trips = spark.createDataFrame(
        [(*route, ts(f"{at}:00")) for at in ["2025-01-01 08:00", "2025-01-01 08:10", "2025-01-01 08:30", "2025-01-02 08:00"]],
        "dataset_name string, id_pc int, id_servicio string, id_sentido int, hh_inicio timestamp_ntz",
    )
    (row,) = reports.excess_waiting_time(slots, trips).collect()
    assert (row.hora, row.n_programados, row.n_observados) == (8, 2, 2)
    assert row.espera_programada == 7.5
    # Intervals of 10 and 20 minutes: (100 + 400) / (2 * 30).
    assert row.espera_observada == pytest.approx(500 / 60)
    assert row.exceso == pytest.approx(500 / 60 - 7.5)


def test_splitting_an_upload_changes_only_the_number_of_uploads(tables):
    def months(gps):
        scope = batches.batch_scope(gps, tables.batch_manifest)
        pings, pools = batches.pool_uploads(gps, scope)
        scored = indicator_stage(trip_stage(tables.with_gps(pings), scope=pools.drop("n_cargas"))).indicators
        return sorted(map(str, scored.select(*INDICATOR_COLUMNS).collect())), {r.dataset_name: r.n_cargas for r in pools.collect()}

    whole, uploads = months(tables.gps_pings)
    # Made up for the test: every second ping of a batch comes in an upload of its own, some in both.
    part = F.pmod(F.xxhash64("ppu", "gps_fecha_hora_chile"), F.lit(5))
    first = F.min("gps_fecha_hora_chile").over(tracks.Window.partitionBy("dataset_name", "servicio"))
    marked = tables.gps_pings.withColumns({"_part": part, "_first": first == F.col("gps_fecha_hora_chile")})
    one = marked.where("_part <= 2 OR _first").drop("_part", "_first")
    two = marked.where("_part >= 2 OR _first").withColumn("dataset_name", F.concat("dataset_name", F.lit("_x"))).drop("_part", "_first")
    split, more = months(one.unionByName(two))
    assert split == whole and whole
    assert more == {name: 2 * n for name, n in uploads.items()}


def test_older_ledger_keeps_a_contract_with_exceptions_only(spark, monkeypatch):
    """A contract without a base plan: its one departure is driven, so it is served."""
    route = dict(id_contrato="C1", id_servicio="L", id_sentido=0)
    places = [(n, -70.0 - 0.02 * n, -33.0) for n in (1, 2)]
    checkpoints = [("C1", 1, "L", 0, n, 100.0, lon, lat) for n, lon, lat in places]
    columns = make_tables(spark).checkpoints.columns
    order = dict(id_contrato="C1", id_pc=1, id_servicio="L", id_sentido=0, radio=100.0)
    checkpoints = [tuple({**order, "n_pc": n, "lon": lon, "lat": lat}[c] for c in columns) for n, lon, lat in places]
    week = dict.fromkeys(["lun", "mar", "mie", "jue", "vie", "sab", "dom"], 1)
    slot = {**route, **week, "id_it": 1, "n_pc": 1, "hh_control": "08:00:00", "t_max": 60.0, "adelanto": 5.0, "atraso": 5.0}
    plan = dict(id_contrato="C1", fecha=ts("2025-01-08").date(), id_po=1, id_it=1, id_pc=1, id_ve=1)
    path = [("07:59:30", -70.02), ("08:00:00", -70.02), ("08:10:00", -70.03), ("08:20:00", -70.04), ("08:20:30", -70.04)]
    rows = [("B1", "C1", "AAAA11", ts(f"2025-01-08 {at}"), lon, -33.0) for at, lon in path]
    empty = make_tables(spark)
    given = make_tables(
        spark,
        gps_pings=rows,
        checkpoints=checkpoints,
        timetables=[tuple(slot[c] for c in empty.timetables.columns)],
        plan_exceptions=[tuple(plan[c] for c in empty.plan_exceptions.columns)],
    )
    monkeypatch.setattr(jobs, "_tables", lambda *_: given)
    assert jobs.legacy_trips_job(spark, "").count() == 1
    (row,) = jobs.legacy_ledger_job(spark, "").collect()
    assert row.id_vehiculo == "AAAA11" and row.hh_control == ts("2025-01-08 08:00:00")
    assert math.isclose(row.kpi_pc, 1.0)
