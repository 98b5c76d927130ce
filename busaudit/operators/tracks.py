"""The way between checkpoints: distances driven, and detours from a route.

Both work on runs of identical pings (``geofence.distinct_pings``, ``ping_runs``), so
repeats cost nothing. A ping without position, or at (0, 0), is no place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busaudit.functions.geo import distance_to_segment, ellipsoid_distance, local_metres
from busaudit.functions.timeutil import full_hour, seconds_between
from busaudit.operators.calendars import ROUTE, route_circles
from busaudit.operators.geofence import COPIES, VEHICLE

TRIP = [*VEHICLE, "id_expedicion"]
#: Metres per second above which the way between two pings is a position error.
MAX_SPEED = 35.0
#: Metres from the line of a route beyond which a bus is on a detour.
DETOUR_METRES = 300.0


def located(runs: DataFrame) -> DataFrame:
    """Runs of pings that have a real position."""
    zero = (F.col("lon") == 0) & (F.col("lat") == 0)
    return runs.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~zero)


def vehicle_kilometres(runs: DataFrame, trips: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Kilometres per vehicle and day, on stored trips and off them.

    A leg joins two successive pings and belongs to the day of the first. It is on a
    trip if one trip covers both pings: trip starts and legs are sorted together
    once, and the latest end of all trips begun so far is compared with the leg's
    end. A leg faster than ``max_speed`` is counted, not measured.
    """
    track = Window.partitionBy(*VEHICLE).orderBy("fechahora_local", "lon", "lat")
    following = {f"_{c}": F.lead(c).over(track) for c in ("fechahora_local", "lon", "lat")}
    legs = located(runs).withColumns(following).where(F.col("_lon").isNotNull() | (F.col(COPIES) > 1))
    metres = ellipsoid_distance(F.col("lon"), F.col("lat"), F.col("_lon"), F.col("_lat"))
    seconds = seconds_between(F.col("fechahora_local"), F.col("_fechahora_local"))
    # The last of a vehicle's pings has a leg only to its own repeat.
    legs = legs.select(
        *VEHICLE,
        "fe_fecha",
        F.col("fechahora_local").alias("_at"),
        F.coalesce("_fechahora_local", "fechahora_local").alias("_until"),
        F.coalesce(metres, F.lit(0.0)).alias("_metres"),
        F.coalesce(metres > max_speed * seconds, F.lit(False)).alias("_error"),
    )
    starts = trips.select(*VEHICLE, F.col("hh_inicio").alias("_at"), F.col("hh_fin").alias("_end"))
    order = Window.partitionBy(*VEHICLE).orderBy(F.col("_at"), F.col("_end").isNull())
    latest = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = legs.unionByName(starts, allowMissingColumns=True).withColumn("_latest", latest)
    on_trip = F.coalesce(F.col("_latest") >= F.col("_until"), F.lit(False))

    def kilometres(kept: Column) -> Column:
        return F.sum(F.when(kept & ~F.col("_error"), F.col("_metres")).otherwise(0.0)) / 1000

    return (
        merged.where(F.col("_until").isNotNull())
        .withColumn("_on_trip", on_trip)
        .groupBy(*VEHICLE, "fe_fecha")
        .agg(
            kilometres(F.col("_on_trip")).alias("km_en_viaje"),
            kilometres(~F.col("_on_trip")).alias("km_vacio"),
            F.count_if("_error").alias("tramos_descartados"),
        )
    )


def pings_of_trips(runs: DataFrame, trips: DataFrame) -> DataFrame:
    """Each trip's pings, from its start to its end, with the trip's other columns.

    Trips are listed for each hour that they touch and joined on it, so a ping only
    meets the trips of its own hour.
    """
    hours = F.sequence(full_hour("hh_inicio"), full_hour("hh_fin"), F.expr("INTERVAL 1 HOUR"))
    listed = trips.withColumn("_hour", F.explode(hours))
    at = F.col("fechahora_local")
    return (
        runs.withColumn("_hour", full_hour("fechahora_local"))
        .join(listed, [*VEHICLE, "_hour"])
        .where(at.between(F.col("hh_inicio"), F.col("hh_fin")))
        .drop("_hour")
    )


def route_lines(calendar: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """The circles of each batch's routes as one array in order of their ordinals."""
    circles = route_circles(checkpoints).where("lon IS NOT NULL AND lat IS NOT NULL")
    sets = calendar.select("dataset_name", "id_contrato", "id_pc").distinct()
    circle = F.struct("n_pc", "lon", "lat", F.coalesce("radio", F.lit(0.0)).alias("radio"))
    lines = circles.groupBy("id_contrato", *ROUTE).agg(F.sort_array(F.collect_list(circle)).alias("linea"))
    return sets.join(lines, ["id_contrato", "id_pc"]).select("dataset_name", *ROUTE, "linea")


def _metres_from_line(line: str, lon: str, lat: str) -> Column:
    """Metres from a ping to the segments that join the circles."""

    def placed(circle: Column) -> Column:
        east, north = local_metres(circle["lon"], circle["lat"], F.col(lon), F.col(lat))
        return F.struct(east.alias("x"), north.alias("y"))

    # A bound name computes each circle's place once for both of its segments.
    return F.transform(F.array(F.transform(line, placed)), _nearest)[0]


def _in_a_circle(line: str, lon: str, lat: str) -> Column:
    return F.exists(line, lambda c: ellipsoid_distance(F.col(lon), F.col(lat), c["lon"], c["lat"]) <= c["radio"])


def _nearest(points: Column) -> Column:
    def segment(point: Column, i: Column) -> Column:
        # A route of one circle is a point; the first circle pairs with itself.
        before = F.get(points, F.greatest(i - 1, F.lit(0)))
        return distance_to_segment(before["x"], before["y"], point["x"], point["y"])

    return F.array_min(F.transform(points, segment))


def route_deviations(
    runs: DataFrame, trips: DataFrame, visits: DataFrame, lines: DataFrame, limit: float = DETOUR_METRES
) -> DataFrame:
    """Stretches of stored trips far from every circle of the route and from the way between them.

    A detour is a longest run of successive pings outside all circles and more than
    ``limit`` metres from the line through their centres. ``n_pc_antes`` and
    ``n_pc_despues`` are the checkpoints the trip passed last before and first after.
    """
    driven = trips.select(*TRIP, *ROUTE, "hh_inicio", "hh_fin")
    on_route = pings_of_trips(located(runs), driven).join(lines, ["dataset_name", *ROUTE])
    measured = on_route.withColumn("_metres", _metres_from_line("linea", "lon", "lat"))
    # Only the few pings far from the line are tested against the circles.
    far = F.when(F.col("_metres") > limit, ~_in_a_circle("linea", "lon", "lat")).otherwise(False)
    columns = [*TRIP, *ROUTE, "id_gps", COPIES, "fechahora_local", "_metres"]
    order = Window.partitionBy(*TRIP).orderBy("id_gps")
    near_so_far = F.count_if(~F.col("_far")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    detours = (
        measured.select(*columns, far.alias("_far"))
        .withColumn("_run", near_so_far)
        .where("_far")
        .groupBy(*TRIP, *ROUTE, "_run")
        .agg(
            F.min("id_gps").alias("primer_id_gps"),
            F.min("fechahora_local").alias("desde"),
            F.max("fechahora_local").alias("hasta"),
            F.sum(COPIES).alias("pings"),
            F.max("_metres").alias("metros_max"),
        )
    )
    passed = visits.select(*TRIP, F.col("id_gps").alias("_gps"), "n_pc")
    earlier, later = F.col("_gps") < F.col("primer_id_gps"), F.col("_gps") > F.col("primer_id_gps")
    keys = [*TRIP, "primer_id_gps", *ROUTE, "desde", "hasta", "pings", "metros_max"]
    return (
        detours.join(passed, TRIP, "left")
        .groupBy(*keys)
        .agg(
            F.max(F.when(earlier, F.struct("_gps", "n_pc")))["n_pc"].alias("n_pc_antes"),
            F.min(F.when(later, F.struct("_gps", "n_pc")))["n_pc"].alias("n_pc_despues"),
        )
    )


def skipped_stretches(passages: DataFrame) -> DataFrame:
    """Checkpoints that a trip skipped on its way, with the nearest ones that it passed.

    ``hh_inicio`` and ``hh_fin`` bound the time between those two passages.
    """
    order = Window.partitionBy(*TRIP).orderBy("n_pc")
    passed = F.when(F.col("hh_pasada").isNotNull(), F.struct("n_pc", "hh_pasada"))
    neighbours = {
        "_before": F.last(passed, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)),
        "_after": F.first(passed, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)),
    }
    skipped = passages.withColumns(neighbours).where(
        F.col("hh_pasada").isNull() & F.col("_before").isNotNull() & F.col("_after").isNotNull()
    )
    return skipped.select(
        *TRIP,
        *ROUTE,
        "n_pc",
        F.col("_before.n_pc").alias("n_pc_antes"),
        F.col("_after.n_pc").alias("n_pc_despues"),
        F.least("_before.hh_pasada", "_after.hh_pasada").alias("hh_inicio"),
        F.greatest("_before.hh_pasada", "_after.hh_pasada").alias("hh_fin"),
    )


def skipped_checkpoint_evidence(runs: DataFrame, passages: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether a bus really stayed away from the checkpoints that its trips skipped.

    ``causa`` is 'dentro' if a ping between the passages before and after lies in the
    circle, 'entre pings' if only the straight way between two pings touches it, and
    'fuera' otherwise, with the metres that were missing. ``hueco_s`` is the longest
    time without a ping.
    """
    stretches = skipped_stretches(passages).join(lines, ["dataset_name", *ROUTE])
    circle = F.filter("linea", lambda c: c["n_pc"] == F.col("n_pc"))[0]
    stretches = stretches.withColumn("_circle", circle).drop("linea")
    keys = [*TRIP, "n_pc", *ROUTE, "n_pc_antes", "n_pc_despues"]
    east, north = local_metres(F.col("lon"), F.col("lat"), F.col("_circle.lon"), F.col("_circle.lat"))
    pings = pings_of_trips(located(runs), stretches).select(
        *keys, "id_gps", "fechahora_local", F.col("_circle.radio").alias("_radius"), east.alias("_x"), north.alias("_y")
    )
    order = Window.partitionBy(*TRIP, "n_pc").orderBy("id_gps")
    onward = {f"{c}_next": F.lead(c).over(order) for c in ("_x", "_y", "fechahora_local")}
    way = distance_to_segment(F.col("_x"), F.col("_y"), F.coalesce("_x_next", "_x"), F.coalesce("_y_next", "_y"))
    closest = (
        pings.withColumns(onward)
        .groupBy(*keys, "_radius")
        .agg(
            F.min(F.hypot("_x", "_y")).alias("_ping"),
            F.min(way).alias("_way"),
            F.coalesce(F.max(seconds_between(F.col("fechahora_local"), F.col("fechahora_local_next"))), F.lit(0)).alias("hueco_s"),
        )
    )
    cause = (
        F.when(F.col("_ping") <= F.col("_radius"), "dentro")
        .when(F.col("_way") <= F.col("_radius"), "entre pings")
        .otherwise("fuera")
    )
    outside = F.greatest(F.col("_way") - F.col("_radius"), F.lit(0.0))
    return closest.select(
        *keys, cause.alias("causa"), F.when(cause == "fuera", outside).otherwise(0.0).alias("metros_fuera"), "hueco_s"
    )
