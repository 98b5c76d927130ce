"""Derived reports over trips, passages, matches and indicators.

All reports are grouped aggregations or per-route windows over the stored
stage outputs, which are far smaller than the pings; each groups by batch
first so partial aggregation happens before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busaudit.operators.calendars import ROUTE

TRIP = ["dataset_name", "id_vehiculo", "id_expedicion"]


def _minutes(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def _hours(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def _service_counts() -> list[Column]:
    programmed = F.col("hh_control").isNotNull()
    served = programmed & F.col("id_vehiculo").isNotNull()
    return [
        F.count_if(programmed).alias("programadas"),
        F.count_if(served).alias("servidas"),
        F.count_if(programmed & F.col("id_vehiculo").isNull()).alias("perdidas"),
        F.count_if(~programmed).alias("adicionales"),
    ]


def monthly_compliance_report(indicators: DataFrame) -> DataFrame:
    """Per batch, line, direction and month: departures and mean scores."""
    counts = _service_counts()
    return indicators.groupBy(
        "dataset_name", "id_contrato", "id_servicio", "id_sentido", F.trunc("fe_fecha", "month").alias("mes")
    ).agg(
        counts[0],
        counts[1],
        counts[3],
        F.avg("kpi_cumplimiento_mes").alias("mean_mes"),
        F.avg("kpi_cumplimiento_dia").alias("mean_dia"),
        F.avg("kpi_cumplimiento_horario").alias("mean_horario"),
    )


def contract_month_scorecard(indicators: DataFrame) -> DataFrame:
    """Per batch, line and direction: departures programmed, served, missed, extra and pass rates."""
    return indicators.groupBy("dataset_name", "id_contrato", "id_servicio", "id_sentido").agg(
        *_service_counts(),
        F.avg("kpi_cumplimiento_mes").alias("tasa_mes"),
        F.avg("kpi_cumplimiento_dia").alias("tasa_dia"),
        F.avg("kpi_cumplimiento_horario").alias("tasa_horario"),
    )


def daily_service_delivery(indicators: DataFrame) -> DataFrame:
    """Per batch, date, line and direction: departures programmed, served, missed and extra."""
    counts = indicators.groupBy("dataset_name", "fe_fecha", "id_servicio", "id_sentido").agg(*_service_counts())
    return counts.withColumn(
        "cumplimiento", F.when(F.col("programadas") > 0, F.col("servidas") / F.col("programadas"))
    )


def lowest_compliance_lines(scorecard: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` line-directions of each batch with the lowest share of departures served."""
    rate = F.col("servidas") / F.col("programadas")
    w = Window.partitionBy("dataset_name").orderBy(rate.asc(), F.col("id_servicio").asc(), F.col("id_sentido").asc())
    return (
        scorecard.where(F.col("programadas") > 0)
        .withColumn("puesto", F.row_number().over(w).cast("int"))
        .where(F.col("puesto") <= top)
        .select("dataset_name", "puesto", "id_servicio", "id_sentido", "programadas", "servidas", rate.alias("tasa_servicio"))
    )


def failure_reason_counts(indicators: DataFrame) -> DataFrame:
    """Indicator rows failing for each reason, per batch and line."""
    return (
        indicators.where(F.col("rn_estado_mes").isNotNull())
        .groupBy("dataset_name", "id_servicio", "rn_estado_mes")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def punctuality_by_hour(indicators: DataFrame) -> DataFrame:
    """Punctuality of served departures by scheduled hour, per batch and line."""
    return (
        indicators.where(F.col("hh_control").isNotNull() & F.col("kpi_ith").isNotNull())
        .groupBy("dataset_name", "id_servicio", F.substring("hh_control", 1, 2).cast("int").alias("hora"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("kpi_ith").alias("ith_medio"),
            F.count_if(F.abs(F.col("kpi_ith")) <= 1).alias("a_tiempo"),
            F.avg("kpi_cumplimiento_horario").alias("tasa_horario"),
        )
    )


def vehicle_month_summary(
    trips: DataFrame, matches: DataFrame, extras: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Per batch and vehicle: trips, matched and extra trips, coverage, hours and unauthorised rows."""
    matched = matches.select(*TRIP).distinct().withColumn("_m", F.lit(1))
    extra = extras.select(*TRIP).distinct().withColumn("_x", F.lit(1))
    per_vehicle = (
        trips.join(matched, TRIP, "left")
        .join(extra, TRIP, "left")
        .groupBy("dataset_name", "id_vehiculo")
        .agg(
            F.count(F.lit(1)).alias("viajes"),
            F.count("_m").alias("emparejados"),
            F.count("_x").alias("adicionales"),
            F.avg("kpi_cumplimiento_pc").alias("cobertura_media"),
            F.sum(_hours(F.col("hh_inicio"), F.col("hh_fin"))).alias("horas"),
        )
    )
    unauthorised = (
        indicators.where(F.col("kpi_ve") == 0)
        .groupBy("dataset_name", "id_vehiculo")
        .agg(F.count(F.lit(1)).alias("sin_autorizacion"))
    )
    return per_vehicle.join(unauthorised, ["dataset_name", "id_vehiculo"], "left").select(
        "dataset_name",
        "id_vehiculo",
        "viajes",
        "emparejados",
        "adicionales",
        "cobertura_media",
        "horas",
        F.coalesce("sin_autorizacion", F.lit(0)).cast("long").alias("sin_autorizacion"),
    )


def unrostered_vehicle_trips(matches: DataFrame, trips: DataFrame, fleet: DataFrame) -> DataFrame:
    """Matched trips whose vehicle is not authorised for the line and day in force."""
    served = matches.select("dataset_name", "id_it_ca", "id_vehiculo", "id_expedicion").join(
        trips.select(*TRIP, "id_pc", "id_servicio", "id_sentido", "hh_inicio"), TRIP
    ).withColumn("fe_fecha", F.to_date("hh_inicio"))
    roster = fleet.where(F.col("id_vehiculo").isNotNull())
    authorised = roster.select("dataset_name", "fe_fecha", "id_pc", "id_servicio", "id_vehiculo").distinct()
    lines_that_day = roster.select(
        "dataset_name", "fe_fecha", "id_vehiculo", F.col("id_servicio").alias("_line")
    ).distinct()
    unauthorised = served.join(authorised, ["dataset_name", "fe_fecha", "id_pc", "id_servicio", "id_vehiculo"], "left_anti")
    other = (
        unauthorised.join(lines_that_day, ["dataset_name", "fe_fecha", "id_vehiculo"])
        .where(F.col("_line") != F.col("id_servicio"))
        .select(*TRIP)
        .distinct()
        .withColumn("en_otra_linea", F.lit(True))
    )
    return unauthorised.join(other, TRIP, "left").select(
        "dataset_name",
        "id_vehiculo",
        "id_expedicion",
        "id_it_ca",
        "id_pc",
        "id_servicio",
        "id_sentido",
        "hh_inicio",
        F.coalesce("en_otra_linea", F.lit(False)).alias("en_otra_linea"),
    )


def checkpoint_miss_rates(passages: DataFrame) -> DataFrame:
    """Per route checkpoint: how often stored trips failed to pass it."""
    return (
        passages.groupBy("dataset_name", *ROUTE, "n_pc")
        .agg(F.count(F.lit(1)).alias("viajes"), F.count_if(F.col("evento_pasada") == 0).alias("omitidos"))
        .withColumn("tasa_omision", F.col("omitidos") / F.col("viajes"))
    )


def observed_headways(trips: DataFrame, matches: DataFrame) -> DataFrame:
    """Minutes between consecutive trip starts per route and day, next to the scheduled interval."""
    slot = matches.select(*TRIP, "hh_control")
    w = Window.partitionBy("dataset_name", *ROUTE, "_day").orderBy("hh_inicio", "id_vehiculo", "id_expedicion")
    with_slot = trips.join(slot, TRIP, "left").withColumn("_day", F.to_date("hh_inicio"))
    prev_start = F.lag("hh_inicio").over(w)
    prev_slot = F.lag("hh_control").over(w)
    return (
        with_slot.withColumns({"_prev_start": prev_start, "_prev_slot": prev_slot})
        .where(F.col("_prev_start").isNotNull())
        .select(
            "dataset_name",
            *ROUTE,
            "id_vehiculo",
            "id_expedicion",
            "hh_inicio",
            _minutes(F.col("_prev_start"), F.col("hh_inicio")).alias("intervalo_min"),
            _minutes(F.col("_prev_slot"), F.col("hh_control")).alias("intervalo_programado_min"),
        )
    )


def trip_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of trip duration (minutes) per batch and route.

    Uses Spark's mergeable quantile summaries, so a route's trips are never
    gathered into one place; the rank error is at most n / ``accuracy``.
    """
    minutes = _minutes(F.col("hh_inicio"), F.col("hh_fin"))
    return trips.groupBy("dataset_name", *ROUTE).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(minutes, 0.5, accuracy).alias("p50"),
        F.percentile_approx(minutes, 0.9, accuracy).alias("p90"),
    )


def trips_per_vehicle_day(trips: DataFrame) -> DataFrame:
    """Trips, lines and hours per vehicle and start day."""
    return trips.groupBy("dataset_name", "id_vehiculo", F.to_date("hh_inicio").alias("fe_fecha")).agg(
        F.count(F.lit(1)).alias("viajes"),
        F.count_distinct("id_servicio").alias("lineas"),
        F.sum(_hours(F.col("hh_inicio"), F.col("hh_fin"))).alias("horas"),
        F.min("hh_inicio").alias("primera"),
        F.max("hh_fin").alias("ultima"),
    )


def travel_time_by_hour(trips: DataFrame, limits: DataFrame) -> DataFrame:
    """Mean duration of complete trips per route and start hour, against the route limit."""
    minutes = _minutes(F.col("hh_inicio"), F.col("hh_fin"))
    limit = limits.select("dataset_name", *ROUTE, "t_max")
    return (
        trips.where(F.col("kpi_cumplimiento_pc") == 1)
        .join(limit, ["dataset_name", *ROUTE], "left")
        .groupBy("dataset_name", *ROUTE, F.hour("hh_inicio").alias("hora"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(minutes).alias("minutos_medio"),
            F.max("t_max").alias("t_max"),
            F.count_if(minutes > F.col("t_max")).alias("sobre_limite"),
        )
    )


def segment_running_times(trips: DataFrame, visits: DataFrame) -> DataFrame:
    """Seconds between first passages at consecutive ordinals, per route segment."""
    kept = visits.join(trips.select(*TRIP), TRIP, "left_semi").select(
        *TRIP, *ROUTE, "n_pc", "fechahora_local"
    )
    following = kept.select(
        *TRIP, (F.col("n_pc") - 1).alias("n_pc"), F.col("fechahora_local").alias("_next_time")
    )
    seconds = F.floor(F.timestamp_diff("MICROSECOND", F.col("fechahora_local"), F.col("_next_time")) / 1_000_000).cast("long")
    return (
        kept.join(following, [*TRIP, "n_pc"])
        .withColumn("_s", seconds)
        .groupBy("dataset_name", *ROUTE, "n_pc")
        .agg(
            F.count(F.lit(1)).alias("n_viajes"),
            F.avg("_s").alias("segundos_medio"),
            F.min("_s").alias("segundos_min"),
            F.max("_s").alias("segundos_max"),
        )
    )


def cumulative_counts() -> tuple[Column, Column]:
    """Running counts of scheduled and of operated departures per batch, line and direction."""
    order = [
        F.col("fe_fecha").asc_nulls_last(),
        F.col("hh_control").asc_nulls_last(),
        F.col("hh_inicio").asc_nulls_last(),
        F.col("id_it_ca").asc_nulls_last(),
        F.col("id_vehiculo").asc_nulls_last(),
        F.col("id_expedicion").asc_nulls_last(),
        F.col("kpi_itd").asc_nulls_last(),
    ]
    w = (
        Window.partitionBy("dataset_name", "id_servicio", "id_sentido")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        F.count("hh_control").over(w).alias("programacion_acumulada"),
        F.count("id_expedicion").over(w).alias("operacion_acumulada"),
    )


def cumulative_service(ledger: DataFrame) -> DataFrame:
    """Running counts of scheduled and operated departures per batch, line and direction."""
    return ledger.select(
        "dataset_name",
        "id_servicio",
        "id_sentido",
        "fe_fecha",
        "hh_control",
        "id_it_ca",
        "id_vehiculo",
        "id_expedicion",
        "hh_inicio",
        *cumulative_counts(),
    )


def rule_set_diff(production: DataFrame, legacy: DataFrame) -> DataFrame:
    """Trips kept by only one of two rule sets, compared on vehicle, times and route."""
    key = ["dataset_name", "id_vehiculo", "hh_inicio", "hh_fin", *ROUTE]

    def side(df: DataFrame, origin: str) -> DataFrame:
        return df.groupBy(*key).agg(F.max("kpi_cumplimiento_pc").alias("kpi_cumplimiento_pc")).withColumn(
            "origen", F.lit(origin)
        )

    prod = side(production, "produccion")
    old = side(legacy, "legado")
    only_prod = prod.join(old.select(*key), key, "left_anti")
    only_old = old.join(prod.select(*key), key, "left_anti")
    return only_prod.unionByName(only_old).select(*key, "kpi_cumplimiento_pc", "origen")


def _waits(departures: DataFrame, kind: str) -> DataFrame:
    """Intervals between successive departures by route and hour, and the mean wait they give.

    A passenger who arrives at any moment waits for half of the interval, and long
    intervals catch more passengers than short ones.
    """
    route_day = ["dataset_name", *ROUTE, "fe_fecha"]
    before = F.lag("hora").over(Window.partitionBy(*route_day).orderBy("hora"))
    minutes = F.timestamp_diff("MICROSECOND", before, F.col("hora")) / F.lit(60_000_000.0)
    return (
        departures.distinct()
        .select("dataset_name", *ROUTE, minutes.alias("_m"), F.hour(F.col("hora")).alias("_hour"))
        .where(F.col("_m").isNotNull())
        .groupBy("dataset_name", *ROUTE, F.col("_hour").alias("hora"))
        .agg(
            F.count(F.lit(1)).alias(f"n_{kind}s"),
            (F.sum(F.col("_m") * F.col("_m")) / (2 * F.sum("_m"))).alias("_wait"),
        )
    )


def excess_waiting_time(slots: DataFrame, trips: DataFrame) -> DataFrame:
    """How much longer passengers wait than the timetable promises, per route and hour.

    Compares the intervals between operating slots with those between the starts of
    stored trips. An interval belongs to the hour of its later departure and never
    crosses midnight.
    """
    planned = slots.where(F.col("operacion_programada") == 1).select(
        "dataset_name", *ROUTE, "fe_fecha", F.col("hh_control").alias("hora")
    )
    driven = trips.select("dataset_name", *ROUTE, F.to_date("hh_inicio").alias("fe_fecha"), F.col("hh_inicio").alias("hora"))
    keys = ["dataset_name", *ROUTE, "hora"]
    both = _waits(planned, "programado").withColumnRenamed("_wait", "espera_programada").join(
        _waits(driven, "observado").withColumnRenamed("_wait", "espera_observada"), keys, "full"
    )
    return both.select(
        *keys,
        F.coalesce("n_programados", F.lit(0)).alias("n_programados"),
        "espera_programada",
        F.coalesce("n_observados", F.lit(0)).alias("n_observados"),
        "espera_observada",
        (F.col("espera_observada") - F.col("espera_programada")).alias("exceso"),
    )
