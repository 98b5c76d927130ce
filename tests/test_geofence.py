"""The grid-cell geofence join against a brute-force pairing and an independent distance."""

import math
import random
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from busaudit.functions.geo import ellipsoid_distance
from busaudit.operators import geofence
from busaudit.rules import PRODUCTION


def vincenty(lon1, lat1, lon2, lat2):
    """Geodesic distance on WGS84 by Vincenty's inverse formula (metres)."""
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    L = math.radians(lon2 - lon1)
    U1, U2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sin_lam, cos_lam = math.sin(lam), math.cos(lam)
        sin_sigma = math.hypot(cosU2 * sin_lam, cosU1 * sinU2 - sinU1 * cosU2 * cos_lam)
        if sin_sigma == 0:
            return 0.0
        cos_sigma = sinU1 * sinU2 + cosU1 * cosU2 * cos_lam
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cosU1 * cosU2 * sin_lam / sin_sigma
        cos2_alpha = 1 - sin_alpha**2
        cos2sm = cos_sigma - 2 * sinU1 * sinU2 / cos2_alpha if cos2_alpha else 0.0
        C = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        prev, lam = lam, L + (1 - C) * f * sin_alpha * (sigma + C * sin_sigma * (cos2sm + C * cos_sigma * (-1 + 2 * cos2sm**2)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = cos2_alpha * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * sin_sigma * (cos2sm + B / 4 * (cos_sigma * (-1 + 2 * cos2sm**2) - B / 6 * cos2sm * (-3 + 4 * sin_sigma**2) * (-3 + 4 * cos2sm**2)))
    return b * A * (sigma - ds)


def test_distance_matches_geodesic(spark):
    rng = random.Random(7)
    pts = []
    for _ in range(200):
        lat = rng.uniform(-60, 60)
        lon = rng.uniform(-179, 179)
        pts.append((lon, lat, lon + rng.uniform(-0.02, 0.02), lat + rng.uniform(-0.02, 0.02)))
    df = spark.createDataFrame(pts, "a double, b double, c double, e double")
    got = [r.m for r in df.select(ellipsoid_distance(F.col("a"), F.col("b"), F.col("c"), F.col("e")).alias("m")).collect()]
    for (lon1, lat1, lon2, lat2), m in zip(pts, got):
        assert abs(m - vincenty(lon1, lat1, lon2, lat2)) < 0.002


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(11)
    centres = [(-70.65 + 0.004 * i, -33.45 + 0.003 * (i % 3)) for i in range(12)]
    checkpoints = [("C1", 1, "A", 0, n, rng.choice([30.0, 80.0, 150.0]), lon, lat) for n, (lon, lat) in enumerate(centres, start=1)]
    # Includes a circle with no radius and pings with no position, which never hit.
    checkpoints.append(("C1", 1, "A", 0, 13, None, -70.6, -33.4))
    pings = []
    for i in range(3000):
        lon, lat = rng.choice(centres)
        pings.append(("B1", "V1", i + 1, datetime(2025, 1, 6, 8), date(2025, 1, 6), lon + rng.uniform(-0.003, 0.003), lat + rng.uniform(-0.003, 0.003)))
    pings.append(("B1", "V1", 5000, datetime(2025, 1, 6, 9), date(2025, 1, 6), None, None))
    ping_df = spark.createDataFrame(pings, "dataset_name string, id_vehiculo string, id_gps long, fechahora_local timestamp_ntz, fe_fecha date, lon double, lat double")
    pc = spark.createDataFrame(checkpoints, "id_contrato string, id_pc int, id_servicio string, id_sentido int, n_pc int, radio double, lon double, lat double")
    cal = spark.createDataFrame([("B1", "C1", date(2025, 1, 6), 1, 1, 1, 1)], "dataset_name string, id_contrato string, fe_fecha date, id_po int, id_it int, id_pc int, id_ve int")
    got = {(r.id_gps, r.n_pc) for r in geofence.geofence_hits(ping_df, cal, pc).collect()}
    expected = set()
    for p in pings:
        if p[5] is None:
            continue
        for c in checkpoints:
            if c[5] is not None and vincenty(p[5], p[6], c[6], c[7]) <= c[5]:
                expected.add((p[2], c[4]))
    assert got == expected
    assert len(got) > 100


def test_ends_of_visits_give_the_events_of_all_hits(spark):
    # Made-up track: a bus jumps between two circles and the open road, also over midnight.
    rng = random.Random(5)
    places = [(-70.60, -33.40), (-70.6001, -33.4001), (-70.65, -33.45), (-70.70, -33.50), (None, None)]
    rows = []
    for vehicle in ("V1", "V2", "V3"):
        place = places[0]
        for minute in range(0, 4320, 9):
            place = rng.choice(places) if rng.random() < 0.4 else place
            at = datetime(2025, 1, 6) + timedelta(minutes=minute)
            rows += [("B1", vehicle, at, at.date(), *place)] * rng.choice([1, 1, 1, 3])
    rows.append(("B1", "V4", datetime(2025, 1, 6, 8), date(2025, 1, 6), *places[0]))
    gps = "dataset_name string, id_vehiculo string, fechahora_local timestamp_ntz, fe_fecha date, lon double, lat double"
    pings = geofence.ping_runs(spark.createDataFrame(rows, gps))
    days = [("B1", "C1", date(2025, 1, k), 1, 1, 1, 1) for k in (6, 7, 8)]
    calendar = spark.createDataFrame(days, "dataset_name string, id_contrato string, fe_fecha date, id_po int, id_it int, id_pc int, id_ve int")
    circles = [("C1", 1, "A", 0, n, *places[k], 80.0) for n, k in ((1, 0), (2, 2), (3, 0))]
    checkpoints = spark.createDataFrame(
        circles, "id_contrato string, id_pc int, id_servicio string, id_sentido int, n_pc int, lon double, lat double, radio double"
    )
    hits, ends = (geofence.geofence_hits(pings, calendar, checkpoints, ends=e) for e in (False, True))
    assert ends.count() < 0.7 * hits.count()
    for rules in (PRODUCTION, replace(PRODUCTION, lone_ping_exits=True)):
        events = [sorted(map(tuple, geofence.passage_runs(h, rules).collect())) for h in (hits, ends)]
        assert events[0] == events[1] and len(events[0]) > 100
