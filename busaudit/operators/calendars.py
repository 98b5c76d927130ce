"""Dated operating plans: which plan, fences, slots and fleet apply on each day.

A contract's plan is versioned: base plans point at a timetable (``id_it``),
a checkpoint set (``id_pc``) and a roster (``id_ve``) over a date range, and
one-day exceptions replace them on their date. Everything here is keyed by
batch, so every batch's month is expanded in one job; the inputs are small
dimension tables and the batch scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busaudit.functions.timeutil import microseconds_of_day, weekday_flag
from busaudit.functions.windows import groups, spread, top1
from busaudit.schemas import WEEKDAYS

PLAN_KEYS = ["id_po", "id_it", "id_pc", "id_ve"]
ROUTE = ["id_pc", "id_servicio", "id_sentido"]
CALENDAR_COLUMNS = ["dataset_name", "id_contrato", "fe_fecha", *PLAN_KEYS]


def period_days(scope: DataFrame) -> DataFrame:
    """One row per batch and day of its period."""
    return scope.where(F.col("fe_ini").isNotNull()).select(
        "dataset_name",
        "id_contrato",
        F.explode(F.sequence("fe_ini", "fe_fin")).alias("fe_fecha"),
    )


def base_calendar(base_plans: DataFrame, scope: DataFrame) -> DataFrame:
    """Base plans of each batch's contract, one row per plan and period day.

    A null bound matches no date; repeated plan rows repeat.
    """
    days = period_days(scope)
    plans = base_plans.where(F.col("fecha_inicio").isNotNull() & F.col("fecha_fin").isNotNull())
    return days.join(
        plans,
        (days.id_contrato == plans.id_contrato)
        & days.fe_fecha.between(plans.fecha_inicio, plans.fecha_fin),
    ).select("dataset_name", days.id_contrato, "fe_fecha", *PLAN_KEYS)


def scoped_exceptions(plan_exceptions: DataFrame, scope: DataFrame) -> DataFrame:
    """One-day exceptions of each batch's contract that fall inside its period."""
    s = scope.select("dataset_name", "id_contrato", "fe_ini", "fe_fin")
    e = plan_exceptions
    return s.join(
        e, (s.id_contrato == e.id_contrato) & e.fecha.between(s.fe_ini, s.fe_fin)
    ).select("dataset_name", s.id_contrato, F.col("fecha").alias("fe_fecha"), *PLAN_KEYS)


def effective_calendar(base_days: DataFrame, plan_exceptions: DataFrame, scope: DataFrame) -> DataFrame:
    """Plan in force per batch and day: base rows unless the day has an exception.

    Exact duplicates collapse; distinct overlapping plans all stay.
    """
    exceptions = scoped_exceptions(plan_exceptions, scope)
    exception_days = exceptions.select("dataset_name", "fe_fecha").distinct()
    kept = base_days.join(exception_days, ["dataset_name", "fe_fecha"], "left_anti")
    return kept.select(*CALENDAR_COLUMNS).unionByName(exceptions.select(*CALENDAR_COLUMNS)).distinct()


def plan_calendar(tables, scope: DataFrame) -> DataFrame:
    """Effective calendar straight from the tables."""
    return effective_calendar(base_calendar(tables.base_plans, scope), tables.plan_exceptions, scope)


def route_circles(checkpoints: DataFrame) -> DataFrame:
    """One circle per contract, checkpoint set, route and ordinal.

    Repeated or second circles for one ordinal keep the smallest radius, then
    longitude, then latitude. The choice does not depend on the date, so it is
    made once on the undated checkpoints.
    """
    return top1(
        checkpoints,
        ["id_contrato", "id_pc", "id_servicio", "id_sentido", "n_pc"],
        [F.col("radio").asc_nulls_last(), F.col("lon").asc_nulls_last(), F.col("lat").asc_nulls_last()],
    )


def checkpoint_sets_in_force(calendar: DataFrame) -> DataFrame:
    """Distinct (batch, contract, date, checkpoint set) of the calendar."""
    return calendar.where(F.col("id_pc").isNotNull()).select(
        "dataset_name", "id_contrato", "fe_fecha", "id_pc"
    ).distinct()


def checkpoint_calendar(calendar: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Circles in force per batch, date, route and ordinal.

    A checkpoint set with no rows leaves one null-padded row.
    """
    sets = calendar.select("dataset_name", "id_contrato", "fe_fecha", "id_pc").distinct()
    circles = route_circles(checkpoints)
    return sets.join(circles, ["id_contrato", "id_pc"], "left").select(
        "dataset_name", "id_contrato", "fe_fecha", "id_pc", "id_servicio", "id_sentido", "n_pc", "radio", "lon", "lat"
    )


def route_terminals(calendar: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Highest ordinal per batch and route: the terminal and the coverage denominator."""
    sets = calendar.where(F.col("id_pc").isNotNull()).select("dataset_name", "id_contrato", "id_pc").distinct()
    ordinals = checkpoints.where(F.col("n_pc").isNotNull()).groupBy("id_contrato", *ROUTE).agg(
        F.max("n_pc").alias("max_pc")
    )
    return sets.join(ordinals, ["id_contrato", "id_pc"]).select("dataset_name", *ROUTE, "max_pc")


def terminals_of(ordinals: DataFrame) -> DataFrame:
    """``route_terminals`` from the output of ``route_ordinals``: its highest ordinal per route."""
    return ordinals.groupBy("dataset_name", *ROUTE).agg(F.max("n_pc").alias("max_pc"))


def route_ordinals(calendar: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Distinct ordinals of each batch's routes over the period."""
    sets = calendar.where(F.col("id_pc").isNotNull()).select("dataset_name", "id_contrato", "id_pc").distinct()
    ordinals = checkpoints.where(F.col("n_pc").isNotNull()).select("id_contrato", *ROUTE, "n_pc").distinct()
    return sets.join(ordinals, ["id_contrato", "id_pc"]).select("dataset_name", *ROUTE, "n_pc")


def route_time_limits(calendar: DataFrame, timetables: DataFrame, by_plan: bool = False) -> DataFrame:
    """Travel-time limit per batch and route used to reject over-long trips.

    The largest limit of the line and direction over all of the contract's
    timetable rows, active version or not, repeated for each checkpoint set in
    force on a day with a timetable version. ``by_plan`` counts only the timetable
    versions in force together with the checkpoint set.
    """
    if by_plan:
        plans = calendar.select("dataset_name", "id_contrato", "id_it", "id_pc").distinct()
        limits = timetables.groupBy("id_contrato", "id_it", "id_servicio", "id_sentido").agg(F.max("t_max").alias("t_max"))
        return plans.join(limits, ["id_contrato", "id_it"]).groupBy("dataset_name", *ROUTE).agg(F.max("t_max").alias("t_max"))
    sets = calendar.where(F.col("id_it").isNotNull()).select("dataset_name", "id_contrato", "id_pc").distinct()
    limits = timetables.groupBy("id_contrato", "id_servicio", "id_sentido").agg(F.max("t_max").alias("t_max"))
    return sets.join(limits, "id_contrato").select("dataset_name", *ROUTE, "t_max")


SLOT_ORDER = [
    "id_contrato",
    "fe_fecha",
    "id_po",
    "id_it",
    "id_servicio",
    "id_sentido",
    "n_pc",
    "hh_control",
    "id_pc",
    "t_max",
    "adelanto",
    "atraso",
    "operacion_programada",
]


def timetable_calendar(calendar: DataFrame, timetables: DataFrame) -> DataFrame:
    """Dated departure slots: origin timetable rows of the plan in force.

    ``operacion_programada`` is the weekday's flag; non-operating slots stay.
    ``id_it_ca`` numbers the slots of each batch in a fixed total order that begins
    with the date: each day is numbered by itself and shifted by the count of the
    batch's earlier days, so no task sorts a whole batch. The counts come from the
    sizes of the timetables, so that the slots are made only once.
    """
    origin = timetables.where(F.col("n_pc") == 1)
    cal = spread(calendar, "dataset_name", "fe_fecha").alias("c")
    # Times are read from their text once a timetable row, not once a departure.
    it = origin.withColumn("_time", microseconds_of_day(F.col("hh_control"))).alias("t")
    slots = cal.join(
        it, (F.col("c.id_contrato") == F.col("t.id_contrato")) & (F.col("c.id_it") == F.col("t.id_it"))
    ).select(
        "c.dataset_name",
        "c.id_contrato",
        "c.fe_fecha",
        "c.id_po",
        "c.id_it",
        "c.id_pc",
        "t.id_servicio",
        "t.id_sentido",
        "t.n_pc",
        F.timestamp_add("MICROSECOND", F.col("t._time"), F.col("c.fe_fecha").cast("timestamp_ntz")).alias("hh_control"),
        "t.t_max",
        "t.adelanto",
        "t.atraso",
        weekday_flag(F.col("c.fe_fecha"), [F.col(f"t.{d}") for d in WEEKDAYS]).alias("operacion_programada"),
    )
    order = [F.col(c).asc_nulls_last() for c in SLOT_ORDER]
    day = ["dataset_name", "fe_fecha"]
    numbered = slots.withColumn("_n", F.row_number().over(groups(*day).orderBy(*order)))
    earlier = Window.partitionBy("dataset_name").orderBy("fe_fecha").rowsBetween(Window.unboundedPreceding, -1)
    sizes = origin.groupBy("id_contrato", "id_it").agg(F.count(F.lit(1)).alias("_size"))
    counts = calendar.join(sizes, ["id_contrato", "id_it"]).groupBy(*day).agg(F.sum("_size").alias("_count"))
    offsets = counts.select(
        *day, F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = numbered.join(offsets, day).withColumn("id_it_ca", (F.col("_offset") + F.col("_n")).cast("long"))
    return numbered.select(
        "dataset_name",
        "id_it_ca",
        "id_contrato",
        "fe_fecha",
        "id_po",
        "id_it",
        "id_pc",
        "id_servicio",
        "id_sentido",
        "n_pc",
        "hh_control",
        "t_max",
        "adelanto",
        "atraso",
        "operacion_programada",
    )


def fleet_calendar(calendar: DataFrame, rosters: DataFrame, distinct: bool = False) -> DataFrame:
    """Vehicles authorised per batch, date, checkpoint set and line.

    A calendar row with no roster rows yields one row with null line and plate. With
    ``distinct`` a vehicle counts once, however many roster rows or plans list it.
    """
    cal = calendar.alias("c")
    ve = rosters.alias("v")
    fleet = cal.join(
        ve, (F.col("c.id_contrato") == F.col("v.id_contrato")) & (F.col("c.id_ve") == F.col("v.id_ve")), "left"
    ).select("c.dataset_name", "c.id_contrato", "c.fe_fecha", "c.id_po", "c.id_pc", "c.id_ve", "v.id_servicio", "v.id_vehiculo")
    return fleet.dropDuplicates(["dataset_name", "fe_fecha", "id_pc", "id_servicio", "id_vehiculo"]) if distinct else fleet


def service_day_profile(slots: DataFrame) -> DataFrame:
    """Per batch, date and route: the day's operating flag and fallback limit.

    The flag is the highest among the slots, a null flag ranking above 1; the
    limit is the largest among slots carrying that flag.
    """
    keys = ["dataset_name", "fe_fecha", *ROUTE]
    by_flag = slots.groupBy(*keys, "operacion_programada").agg(F.max("t_max").alias("t_max"))
    return top1(by_flag, keys, [F.col("operacion_programada").desc_nulls_first()]).select(
        *keys, "operacion_programada", "t_max"
    )


def plan_gaps(scope: DataFrame, calendar: DataFrame) -> DataFrame:
    """Period days of each batch with no plan or with several distinct plans."""
    days = period_days(scope)
    counts = calendar.select("dataset_name", "fe_fecha", *PLAN_KEYS).distinct().groupBy(
        "dataset_name", "fe_fecha"
    ).agg(F.count(F.lit(1)).alias("n_planes"))
    return (
        days.join(counts, ["dataset_name", "fe_fecha"], "left")
        .select("dataset_name", "id_contrato", "fe_fecha", F.coalesce("n_planes", F.lit(0)).cast("long").alias("n_planes"))
        .where(F.col("n_planes") != 1)
    )


def dangling_plan_versions(
    base_plans: DataFrame, plan_exceptions: DataFrame, timetables: DataFrame, checkpoints: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Plan rows pointing at a timetable, checkpoint set or roster version with no rows."""
    plans = base_plans.select(F.lit("po").alias("origen"), "id_contrato", *PLAN_KEYS).unionByName(
        plan_exceptions.select(F.lit("poe").alias("origen"), "id_contrato", *PLAN_KEYS)
    )
    pointers = plans.select(
        "origen",
        "id_contrato",
        "id_po",
        F.explode(
            F.array(
                F.struct(F.lit("it").alias("tipo"), F.col("id_it").alias("version")),
                F.struct(F.lit("pc").alias("tipo"), F.col("id_pc").alias("version")),
                F.struct(F.lit("ve").alias("tipo"), F.col("id_ve").alias("version")),
            )
        ).alias("p"),
    ).select("origen", "id_contrato", "id_po", "p.tipo", "p.version")
    present = (
        timetables.select("id_contrato", F.lit("it").alias("tipo"), F.col("id_it").alias("version"))
        .unionByName(checkpoints.select("id_contrato", F.lit("pc").alias("tipo"), F.col("id_pc").alias("version")))
        .unionByName(rosters.select("id_contrato", F.lit("ve").alias("tipo"), F.col("id_ve").alias("version")))
        .distinct()
    )
    return pointers.join(present, ["id_contrato", "tipo", "version"], "left_anti").select(
        "origen", "id_contrato", "id_po", "tipo", "version"
    ).distinct()


def scoped_plan_rows(tables, scope: DataFrame) -> DataFrame:
    """How many rows of each plan table a batch run reads for its contract."""
    s = scope.select("dataset_name", "id_contrato", "fe_ini", "fe_fin")
    sources = {
        "po": tables.base_plans.select("id_contrato", F.lit(None).cast("date").alias("fecha")),
        "poe": tables.plan_exceptions.select("id_contrato", "fecha"),
        "pc": tables.checkpoints.select("id_contrato", F.lit(None).cast("date").alias("fecha")),
        "it": tables.timetables.select("id_contrato", F.lit(None).cast("date").alias("fecha")),
        "ve": tables.rosters.select("id_contrato", F.lit(None).cast("date").alias("fecha")),
    }
    rows = None
    for name, df in sources.items():
        tagged = df.withColumn("tabla", F.lit(name))
        rows = tagged if rows is None else rows.unionByName(tagged)
    counts = (
        s.join(rows, "id_contrato")
        .where((F.col("tabla") != "poe") | F.col("fecha").between(F.col("fe_ini"), F.col("fe_fin")))
        .groupBy("dataset_name", "tabla")
        .agg(F.count(F.lit(1)).alias("filas"))
    )
    grid = s.select("dataset_name", "id_contrato", F.explode(F.array(*[F.lit(t) for t in sources])).alias("tabla"))
    return grid.join(counts, ["dataset_name", "tabla"], "left").select(
        "dataset_name", "id_contrato", "tabla", F.coalesce("filas", F.lit(0)).cast("long").alias("filas")
    )


# DuckDB statements over tables registered under their own names, stating
# what the operators above return; tests compare the two.
_SCOPE_SQL = """
scope AS (
  SELECT dataset_name, min(servicio) AS id_contrato,
         CAST(date_trunc('month', min(gps_fecha_hora_chile)) AS DATE) AS fe_ini,
         last_day(CAST(min(gps_fecha_hora_chile) AS DATE)) AS fe_fin
  FROM gps_pings GROUP BY dataset_name),
days AS (
  SELECT dataset_name, id_contrato, CAST(g AS DATE) AS fe_fecha
  FROM scope, unnest(generate_series(CAST(fe_ini AS TIMESTAMP), CAST(fe_fin AS TIMESTAMP), INTERVAL 1 DAY)) AS t(g)),
base AS (
  SELECT d.dataset_name, d.id_contrato, d.fe_fecha, p.id_po, p.id_it, p.id_pc, p.id_ve
  FROM days d JOIN base_plans p ON p.id_contrato = d.id_contrato AND d.fe_fecha BETWEEN p.fecha_inicio AND p.fecha_fin),
exc AS (
  SELECT s.dataset_name, s.id_contrato, e.fecha AS fe_fecha, e.id_po, e.id_it, e.id_pc, e.id_ve
  FROM scope s JOIN plan_exceptions e ON e.id_contrato = s.id_contrato AND e.fecha BETWEEN s.fe_ini AND s.fe_fin),
calendar AS (
  SELECT * FROM exc
  UNION
  SELECT * FROM base b WHERE NOT EXISTS (SELECT 1 FROM exc WHERE exc.dataset_name = b.dataset_name AND exc.fe_fecha = b.fe_fecha))
"""

BASE_CALENDAR_SQL = "WITH " + _SCOPE_SQL + "SELECT * FROM base"

EFFECTIVE_CALENDAR_SQL = "WITH " + _SCOPE_SQL + "SELECT * FROM calendar"

PLAN_GAPS_SQL = "WITH " + _SCOPE_SQL + """
SELECT d.dataset_name, d.id_contrato, d.fe_fecha,
       (SELECT count(*) FROM (SELECT DISTINCT id_po, id_it, id_pc, id_ve FROM calendar c
                              WHERE c.dataset_name = d.dataset_name AND c.fe_fecha = d.fe_fecha)) AS n_planes
FROM days d
WHERE (SELECT count(*) FROM (SELECT DISTINCT id_po, id_it, id_pc, id_ve FROM calendar c
                             WHERE c.dataset_name = d.dataset_name AND c.fe_fecha = d.fe_fecha)) <> 1
"""

ROUTE_TIME_LIMITS_SQL = "WITH " + _SCOPE_SQL + """
SELECT s.dataset_name, s.id_pc, l.id_servicio, l.id_sentido, l.t_max
FROM (SELECT DISTINCT dataset_name, id_contrato, id_pc FROM calendar WHERE id_it IS NOT NULL) s
JOIN (SELECT id_contrato, id_servicio, id_sentido, max(t_max) AS t_max FROM timetables GROUP BY ALL) l
  ON l.id_contrato = s.id_contrato
"""

ROUTE_TERMINALS_SQL = "WITH " + _SCOPE_SQL + """
SELECT s.dataset_name, s.id_pc, p.id_servicio, p.id_sentido, max(p.n_pc) AS max_pc
FROM (SELECT DISTINCT dataset_name, id_contrato, id_pc FROM calendar) s
JOIN checkpoints p ON p.id_contrato = s.id_contrato AND p.id_pc = s.id_pc
WHERE p.n_pc IS NOT NULL
GROUP BY ALL
"""

FLEET_CALENDAR_SQL = "WITH " + _SCOPE_SQL + """
SELECT c.dataset_name, c.id_contrato, c.fe_fecha, c.id_po, c.id_pc, c.id_ve, r.id_servicio, r.id_vehiculo
FROM calendar c LEFT JOIN rosters r ON r.id_contrato = c.id_contrato AND r.id_ve = c.id_ve
"""

CHECKPOINT_CALENDAR_SQL = "WITH " + _SCOPE_SQL + """
, joined AS (
  SELECT c.dataset_name, c.id_contrato, c.fe_fecha, c.id_pc, p.id_servicio, p.id_sentido, p.n_pc, p.radio, p.lon, p.lat
  FROM calendar c LEFT JOIN checkpoints p ON p.id_contrato = c.id_contrato AND p.id_pc = c.id_pc)
SELECT dataset_name, id_contrato, fe_fecha, id_pc, id_servicio, id_sentido, n_pc, radio, lon, lat
FROM joined
QUALIFY row_number() OVER (PARTITION BY dataset_name, fe_fecha, id_pc, id_servicio, id_sentido, n_pc
                           ORDER BY radio NULLS LAST, lon NULLS LAST, lat NULLS LAST) = 1
"""

DANGLING_PLAN_VERSIONS_SQL = """
WITH plans AS (
  SELECT 'po' AS origen, id_contrato, id_po, id_it, id_pc, id_ve FROM base_plans
  UNION ALL
  SELECT 'poe', id_contrato, id_po, id_it, id_pc, id_ve FROM plan_exceptions)
SELECT DISTINCT origen, id_contrato, id_po, 'it' AS tipo, id_it AS version FROM plans p
WHERE NOT EXISTS (SELECT 1 FROM timetables t WHERE t.id_contrato = p.id_contrato AND t.id_it = p.id_it)
UNION
SELECT DISTINCT origen, id_contrato, id_po, 'pc', id_pc FROM plans p
WHERE NOT EXISTS (SELECT 1 FROM checkpoints t WHERE t.id_contrato = p.id_contrato AND t.id_pc = p.id_pc)
UNION
SELECT DISTINCT origen, id_contrato, id_po, 've', id_ve FROM plans p
WHERE NOT EXISTS (SELECT 1 FROM rosters t WHERE t.id_contrato = p.id_contrato AND t.id_ve = p.id_ve)
"""

SCOPED_PLAN_ROWS_SQL = "WITH " + _SCOPE_SQL + """
SELECT s.dataset_name, s.id_contrato, t.tabla,
       CASE t.tabla
         WHEN 'po' THEN (SELECT count(*) FROM base_plans x WHERE x.id_contrato = s.id_contrato)
         WHEN 'poe' THEN (SELECT count(*) FROM plan_exceptions x WHERE x.id_contrato = s.id_contrato AND x.fecha BETWEEN s.fe_ini AND s.fe_fin)
         WHEN 'pc' THEN (SELECT count(*) FROM checkpoints x WHERE x.id_contrato = s.id_contrato)
         WHEN 'it' THEN (SELECT count(*) FROM timetables x WHERE x.id_contrato = s.id_contrato)
         ELSE (SELECT count(*) FROM rosters x WHERE x.id_contrato = s.id_contrato)
       END AS filas
FROM scope s, (VALUES ('po'), ('poe'), ('pc'), ('it'), ('ve')) AS t(tabla)
"""
