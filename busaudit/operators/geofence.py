"""From raw pings to checkpoint passage events.

Pings are numbered per vehicle in time order, joined to the checkpoint
circles in force on their date through a grid-cell equi-join, and the in-circle
runs are turned into entry / exit events. After the spatial join the data is
hash-partitioned once by (batch, vehicle); every later window in this module
and in ``trips`` partitions by a superset of that key, so Spark reuses the one
exchange instead of shuffling per step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busaudit.functions.geo import cell_of, circle_cells, ellipsoid_distance
from busaudit.functions.windows import groups, small_table
from busaudit.operators.calendars import ROUTE, checkpoint_sets_in_force, route_circles
from busaudit.rules import PRODUCTION, Rules

VEHICLE = ["dataset_name", "id_vehiculo"]
TRACK = [*VEHICLE, *ROUTE]


COPIES = "n_copias"
#: Positions of the vehicle's pings before and after a run on the same day.
BEFORE = ["_lon_before", "_lat_before"]
AFTER = ["_lon_after", "_lat_after"]
#: Whether those pings lie in the same circle as a hit.
JOINED = ["_joined_before", "_joined_after"]


def _copies(df: DataFrame) -> Column:
    """Number of identical pings a row stands for (1 where the frame has no runs)."""
    return F.col(COPIES) if COPIES in df.columns else F.lit(1)


def distinct_pings(gps: DataFrame) -> DataFrame:
    """One row for each run of identical pings, with its size (``n_copias``)."""
    gps = gps.where(F.col("fe_fecha").isNotNull())
    return gps.groupBy(*VEHICLE, "fe_fecha", "fechahora_local", "lon", "lat").agg(F.count(F.lit(1)).alias(COPIES))


def ping_runs(gps: DataFrame) -> DataFrame:
    """Number each vehicle's pings in time order, one row per run of identical pings.

    Identical pings (same batch, vehicle, time and position) are collapsed by
    a map-side aggregation before any shuffle, so a feed that repeats one
    ping millions of times costs one row, not one sorted group. Each run
    keeps the number of its first ping (``id_gps``) and its size
    (``n_copias``); its pings take the numbers ``id_gps`` to
    ``id_gps + n_copias - 1``.

    The numbering is split by day: each (batch, vehicle, day) is numbered by
    its own window over distinct pings and shifted by the count of the
    vehicle's earlier days, so no task sorts a vehicle's whole month. A run also
    knows the positions next to it on its day, null where there is none.
    """
    day_key = [*VEHICLE, "fe_fecha"]
    order = [F.col("fechahora_local").asc(), F.col("lon").asc_nulls_last(), F.col("lat").asc_nulls_last()]
    # Sorting compares the number first, and the texts only within one day of a vehicle.
    by_time = Window.partitionBy("_day", *day_key).orderBy(*order)
    running = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beside = {name: F.lag(c).over(by_time) for name, c in zip(BEFORE, ("lon", "lat"))}
    beside |= {name: F.lead(c).over(by_time) for name, c in zip(AFTER, ("lon", "lat"))}
    days = distinct_pings(gps).repartition(*day_key).withColumn("_day", F.xxhash64(*day_key))
    within_day = days.withColumns({"_end": F.sum(COPIES).over(running), **beside})
    # Counted from the pings: each task sends one row per vehicle and day, which is
    # far less work than to build and sort the runs a second time.
    per_day = gps.where(F.col("fe_fecha").isNotNull()).groupBy(*day_key).agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*VEHICLE).orderBy("fe_fecha").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*day_key, F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_offset"))
    return within_day.join(offsets, day_key).select(
        "dataset_name",
        "id_vehiculo",
        (F.col("_offset") + F.col("_end") - F.col(COPIES) + 1).cast("long").alias("id_gps"),
        F.col(COPIES).cast("long").alias(COPIES),
        "fechahora_local",
        "fe_fecha",
        "lon",
        "lat",
        *BEFORE,
        *AFTER,
    )


def expand_runs(runs: DataFrame, state: Column | None = None) -> DataFrame:
    """One row per ping from rows that stand for runs of identical pings.

    ``state`` (optional) gives the ``estado_evento`` of a run's ping from its
    position ``_pos`` in the run. The expansion is a narrow generate; it is
    only used for outputs that list every ping.
    """
    if COPIES not in runs.columns:
        return runs if state is None else runs.withColumn("_pos", F.lit(0)).withColumn("estado_evento", state).drop("_pos")
    rows = runs.select("*", F.posexplode(F.array_repeat(F.lit(0), F.col(COPIES).cast("int"))).alias("_pos", "_z"))
    rows = rows.withColumn("id_gps", F.col("id_gps") + F.col("_pos"))
    if state is not None:
        rows = rows.withColumn("estado_evento", state)
    return rows.drop("_pos", "_z", COPIES)


def sequence_pings(gps: DataFrame) -> DataFrame:
    """Number each vehicle's pings 1, 2, ... in time order within its batch.

    Every ping takes a number, with or without position, so a gap in the
    numbers of in-circle pings means the bus was elsewhere. Ties in time are
    ordered by longitude then latitude, nulls last; identical pings take
    consecutive numbers.
    """
    return expand_runs(ping_runs(gps)).select(
        "dataset_name", "id_vehiculo", "id_gps", "fechahora_local", "fe_fecha", "lon", "lat"
    )


def fence_cells(calendar: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Circles of each contract's checkpoint sets, one row per grid cell touched."""
    circles = route_circles(checkpoints).where(
        F.col("radio").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    )
    lon_cells, lat_cells = circle_cells(F.col("lon"), F.col("lat"), F.col("radio"))
    contracts = calendar.select("id_contrato", "id_pc").distinct()
    return (
        circles.join(contracts, ["id_contrato", "id_pc"], "left_semi")
        .select(
            "id_contrato",
            *ROUTE,
            "n_pc",
            "radio",
            F.col("lon").alias("pc_lon"),
            F.col("lat").alias("pc_lat"),
            F.explode(lon_cells).alias("cx"),
            lat_cells.alias("_lat_cells"),
        )
        .select("*", F.explode("_lat_cells").alias("cy"))
        .drop("_lat_cells")
    )


def geofence_hits(pings: DataFrame, calendar: DataFrame, checkpoints: DataFrame, ends: bool = False) -> DataFrame:
    """Every (ping, circle) pair of the same batch and date within the radius.

    Each ping is tested against every route of its batch's contract, whatever
    the roster says. Pings get one grid cell and circles are expanded to the
    cells their bounding box touches, so the join is an equi-join on
    (contract, checkpoint set, cell) with an exact distance test after it, and
    no pair can appear twice. Both right-hand tables grow with contracts and
    days, not with pings, and are broadcast after a row-count check. Runs of
    identical pings (``n_copias``) are tested once and keep their size.

    With ``ends``, only the end of each visit that can give an event is listed: the
    last run at the origin, the first elsewhere. ``JOINED`` tells which neighbours on
    the day share the circle. A visit may go on past midnight, so the runs at the
    other end of a day stay too.
    """
    sets = small_table(checkpoint_sets_in_force(calendar), within=calendar)
    cells = small_table(fence_cells(calendar, checkpoints))
    located = pings.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).withColumns(
        {"cx": cell_of(F.col("lon")), "cy": cell_of(F.col("lat"))}
    )
    pairs = located.join(sets, ["dataset_name", "fe_fecha"]).join(cells, ["id_contrato", "id_pc", "cx", "cy"])

    def inside(lon: str, lat: str) -> Column:
        return ellipsoid_distance(F.col(lon), F.col(lat), F.col("pc_lon"), F.col("pc_lat")) <= F.col("radio")

    hits = pairs.where(inside("lon", "lat"))
    runs = [COPIES] if COPIES in pings.columns else []
    if ends:
        hits = hits.withColumns({j: F.coalesce(inside(*p), F.lit(False)) for j, p in zip(JOINED, (BEFORE, AFTER))})
        origin = F.col("n_pc") == 1
        leaving = ~F.col(JOINED[1]) | F.col(BEFORE[0]).isNull()
        entering = ~F.col(JOINED[0]) | F.col(AFTER[0]).isNull()
        hits = hits.where(F.when(origin, leaving).otherwise(entering))
        runs += JOINED
    return hits.select("dataset_name", "id_vehiculo", "id_gps", *runs, "fechahora_local", *ROUTE, "n_pc")


def by_vehicle(df: DataFrame) -> DataFrame:
    """Hash-partition by (batch, vehicle), the key every per-vehicle window extends."""
    return df.repartition(*VEHICLE)


def _state(gid: Column, prev: Column, nxt: Column, rules: Rules) -> Column:
    """Visit state of one in-circle ping from the numbers of its neighbouring hits."""
    enters = prev.isNull() | (prev < gid - 1)
    leaves = nxt.isNull() | (nxt > gid + 1)
    # A circle with a single hit counts as entered and never left, unless corrected.
    only = prev.isNull() & nxt.isNull() & F.lit(not rules.lone_ping_exits)
    return (
        F.when(enters & leaves & ~only, 11).when(enters, 1).when(leaves, -1).otherwise(0).cast("int")
    )


def _run_states(hits: DataFrame, rules: Rules) -> DataFrame:
    """States of the first (``_first``) and last (``_last``) ping of each run of hits.

    Pings inside a run of identical pings are consecutive, so only the run's
    ends can border a gap: the first ping's earlier neighbour is the previous
    run's last ping and the last ping's later neighbour is the next run's
    first. Every ping strictly inside a run is ``inside`` (0). Where only ends of
    visits are given, ``JOINED`` stands in for the neighbours that were left out.
    """
    w = groups(*TRACK, "n_pc").orderBy("id_gps")
    first = F.col("id_gps")
    last = first + _copies(hits) - 1
    prev_end = F.lag(last).over(w)
    next_start = F.lead(first).over(w)
    if JOINED[0] in hits.columns:
        prev_end = F.when(F.col(JOINED[0]), first - 1).otherwise(prev_end)
        next_start = F.when(F.col(JOINED[1]), last + 1).otherwise(next_start)
    single = _copies(hits) == 1
    return hits.withColumns(
        {
            "_first": _state(first, prev_end, F.when(single, next_start).otherwise(first + 1), rules),
            "_last": _state(last, F.when(single, prev_end).otherwise(last - 1), next_start, rules),
        }
    )


def fence_transitions(hits: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """Mark each in-circle ping as entering (1), inside (0), leaving (-1) or a lone visit (11).

    A visit is a run of consecutive ``id_gps`` within one vehicle, route and
    ordinal. If the vehicle has a single hit at that checkpoint, it is marked
    as entering. Runs of identical pings are expanded to one row per ping.
    """
    last_pos = _copies(hits) - 1
    state = F.when(F.col("_pos") == 0, F.col("_first")).when(F.col("_pos") == last_pos, F.col("_last")).otherwise(0)
    return expand_runs(_run_states(hits, rules), state.cast("int")).drop("_first", "_last")


def passage_events(states: DataFrame) -> DataFrame:
    """Exits from the origin circle and entries into every other circle."""
    return states.where(
        ((F.col("n_pc") == 1) & F.col("estado_evento").isin(-1, 11))
        | ((F.col("n_pc") > 1) & F.col("estado_evento").isin(1, 11))
    )


def passage_runs(hits: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """``passage_events`` computed on runs of hits, without expanding them.

    A run yields at most one event: at the origin only its last ping can be
    leaving (-1) or a lone visit (11), elsewhere only its first ping can be
    entering (1) or a lone visit. The result has one row per event ping, as
    if the runs had been expanded.
    """
    origin = F.col("n_pc") == 1
    events = _run_states(hits, rules).select(
        "dataset_name",
        "id_vehiculo",
        F.when(origin, F.col("id_gps") + _copies(hits) - 1).otherwise(F.col("id_gps")).alias("id_gps"),
        "fechahora_local",
        *ROUTE,
        "n_pc",
        F.when(origin, F.col("_last")).otherwise(F.col("_first")).alias("estado_evento"),
    )
    return passage_events(events)


def debounce_events(events: DataFrame) -> DataFrame:
    """Collapse consecutive events at one checkpoint of a route to one.

    At the origin the last of a run is kept (the real departure), elsewhere
    the first (the arrival).
    """
    w = Window.partitionBy(*TRACK).orderBy("id_gps", "n_pc")
    n = F.col("n_pc")
    nxt = F.col("_next")
    prev = F.col("_prev")
    keep = ((n == 1) & (nxt.isNull() | (nxt != 1))) | ((n != 1) & (prev.isNull() | (prev != n)))
    neighbours = events.withColumns({"_next": F.lead("n_pc").over(w), "_prev": F.lag("n_pc").over(w)})
    return neighbours.where(keep).select(
        "dataset_name", "id_vehiculo", "id_gps", "fechahora_local", *ROUTE, "n_pc"
    )


def checkpoint_dwell_times(hits: DataFrame) -> DataFrame:
    """Time spent inside each circle per visit, from first to last ping of the visit.

    Works on per-ping hits or on runs of identical pings (``n_copias``).
    """
    w = Window.partitionBy(*TRACK, "n_pc").orderBy("id_gps")
    copies = _copies(hits)
    prev_end = F.lag(F.col("id_gps") + copies - 1).over(w)
    visit_start = F.coalesce(F.col("id_gps") - prev_end != 1, F.lit(True))
    visits = hits.withColumns({"_start": visit_start.cast("int"), "_k": copies}).withColumn(
        "_visit", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        visits.groupBy(*TRACK, "n_pc", "_visit")
        .agg(
            F.min("id_gps").alias("primer_id_gps"),
            F.min("fechahora_local").alias("entrada"),
            F.max("fechahora_local").alias("salida"),
            F.sum("_k").cast("long").alias("pings"),
        )
        .select(
            *TRACK,
            "n_pc",
            "primer_id_gps",
            "entrada",
            "salida",
            "pings",
            F.floor(F.timestamp_diff("MICROSECOND", F.col("entrada"), F.col("salida")) / 1_000_000).cast("long").alias("segundos"),
        )
    )


# DuckDB statement over the pings registered as ``gps_pings``, stating what
# ``sequence_pings`` returns.
SEQUENCE_PINGS_SQL = """
SELECT dataset_name, ppu AS id_vehiculo,
       row_number() OVER (PARTITION BY dataset_name, ppu
                          ORDER BY gps_fecha_hora_chile, gps_longitud NULLS LAST, gps_latitud NULLS LAST) AS id_gps,
       gps_fecha_hora_chile AS fechahora_local, CAST(gps_fecha_hora_chile AS DATE) AS fe_fecha,
       gps_longitud AS lon, gps_latitud AS lat
FROM gps_pings
"""
