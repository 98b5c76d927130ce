"""KPI ledger and compliance scores.

The ledger has three kinds of rows: a served slot (slot and trip), a missed
slot (slot only) and an extra trip (trip only). KPIs are plain column
expressions; the only joins are to the trip, slot and roster tables on their
keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busaudit.functions.timeutil import time_of_day
from busaudit.rules import PRODUCTION, Rules

LEDGER_COLUMNS = [
    "dataset_name",
    "dataset_table_name",
    "id_contrato",
    "id_servicio",
    "id_sentido",
    "fe_fecha",
    "hh_control",
    "id_it_ca",
    "id_vehiculo",
    "id_expedicion",
    "hh_inicio",
    "hh_fin",
    "kpi_pc",
    "kpi_tv",
    "kpi_ve",
    "kpi_itd",
    "kpi_ith",
]

_TRIP_FIELDS = ["id_pc", "id_servicio", "id_sentido", "hh_inicio", "hh_fin", "kpi_cumplimiento_pc", "id_contrato"]


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def kpi_ledger(
    slots: DataFrame,
    matches: DataFrame,
    extras: DataFrame,
    trips: DataFrame,
    fleet: DataFrame,
    scope: DataFrame,
    rules: Rules = PRODUCTION,
) -> DataFrame:
    """Served slots, missed slots and extra trips with their unscored KPIs."""
    slot_cols = [
        "dataset_name",
        "id_it_ca",
        F.col("id_contrato").alias("s_contrato"),
        F.col("id_servicio").alias("s_servicio"),
        F.col("id_sentido").alias("s_sentido"),
        F.col("fe_fecha").alias("s_fecha"),
        "hh_control",
        F.col("t_max").alias("s_t_max"),
        "adelanto",
        "atraso",
    ]
    trip_cols = trips.select(
        "dataset_name", "id_vehiculo", "id_expedicion", *[F.col(c).alias(f"t_{c}") for c in _TRIP_FIELDS]
    )
    served = (
        matches.select("dataset_name", "id_it_ca", "id_vehiculo", "id_expedicion")
        .join(slots.select(*slot_cols), ["dataset_name", "id_it_ca"])
        .join(trip_cols, ["dataset_name", "id_vehiculo", "id_expedicion"])
        .withColumns(
            {
                "_kind": F.lit("served"),
                "_x_t_max": _null("double"),
                "_x_flag": _null("int"),
                "_roster_day": F.to_date("t_hh_inicio"),
            }
        )
    )
    missed = (
        slots.where(F.col("operacion_programada") == 1)
        .join(matches.select("dataset_name", "id_it_ca"), ["dataset_name", "id_it_ca"], "left_anti")
        .select(*slot_cols)
        .withColumns(
            {
                "id_vehiculo": _null("string"),
                "id_expedicion": _null("long"),
                **{f"t_{c}": _null(t) for c, t in zip(_TRIP_FIELDS, ["int", "string", "int", "timestamp_ntz", "timestamp_ntz", "double", "string"])},
                "_kind": F.lit("missed"),
                "_x_t_max": _null("double"),
                "_x_flag": _null("int"),
                "_roster_day": _null("date"),
            }
        )
    )
    start = F.col("hh_inicio")
    if rules.extra_roster_by_timestamp:
        # The start timestamp is compared with the roster date, so only a
        # start at exactly midnight can be authorised.
        roster_day = F.when(start == F.to_date(start).cast("timestamp_ntz"), F.to_date(start))
    else:
        roster_day = F.to_date(start)
    extra = extras.select(
        "dataset_name",
        _null("long").alias("id_it_ca"),
        _null("string").alias("s_contrato"),
        _null("string").alias("s_servicio"),
        _null("int").alias("s_sentido"),
        _null("date").alias("s_fecha"),
        _null("timestamp_ntz").alias("hh_control"),
        _null("double").alias("s_t_max"),
        _null("double").alias("adelanto"),
        _null("double").alias("atraso"),
        "id_vehiculo",
        "id_expedicion",
        *[F.col(c).alias(f"t_{c}") for c in _TRIP_FIELDS],
        F.lit("extra").alias("_kind"),
        F.col("t_max").alias("_x_t_max"),
        F.col("operacion_programada").alias("_x_flag"),
        roster_day.alias("_roster_day"),
    )
    rows = served.unionByName(missed).unionByName(extra)
    authorised = fleet.where(F.col("id_vehiculo").isNotNull()).select(
        "dataset_name",
        F.col("fe_fecha").alias("_roster_day"),
        F.col("id_pc").alias("t_id_pc"),
        F.col("id_servicio").alias("t_id_servicio"),
        "id_vehiculo",
        F.lit(True).alias("_rostered"),
    )
    rows = rows.join(authorised, ["dataset_name", "_roster_day", "t_id_pc", "t_id_servicio", "id_vehiculo"], "left")
    minutes = F.timestamp_diff("MICROSECOND", F.col("t_hh_inicio"), F.col("t_hh_fin")) / F.lit(60_000_000.0)
    limit = F.coalesce(F.col("s_t_max"), F.col("_x_t_max"))
    kpi_tv = F.when(limit.isNotNull() & (limit != 0), minutes / limit)
    offset_min = F.timestamp_diff("MICROSECOND", F.col("hh_control"), F.col("t_hh_inicio")) / F.lit(60_000_000.0)
    tolerance = F.when(F.col("t_hh_inicio") < F.col("hh_control"), F.col("adelanto")).otherwise(F.col("atraso"))
    extra_ith = _null("double") if rules.extra_ith_null else F.lit(0.0)
    kpi_ith = (
        F.when(F.col("_kind") == "extra", extra_ith)
        .when(F.col("_kind") == "missed", _null("double"))
        .when(tolerance == 0, F.lit(0.0))
        .otherwise(offset_min / tolerance)
    )
    kpi_ve = F.when(F.col("id_expedicion").isNull(), _null("double")).when(
        F.col("_rostered").isNotNull(), F.lit(1.0)
    ).otherwise(F.lit(0.0))
    kpi_itd = (
        F.when(F.col("_kind") == "served", F.lit(1))
        .when(F.col("_kind") == "extra", F.coalesce(F.col("_x_flag"), F.lit(1)))
        .otherwise(_null("int"))
    )
    batch = scope.select("dataset_name", "dataset_table_name")
    return rows.join(batch, "dataset_name", "left").select(
        "dataset_name",
        "dataset_table_name",
        F.coalesce("s_contrato", "t_id_contrato").alias("id_contrato"),
        F.coalesce("s_servicio", "t_id_servicio").alias("id_servicio"),
        F.coalesce("s_sentido", "t_id_sentido").alias("id_sentido"),
        F.coalesce("s_fecha", F.to_date("t_hh_inicio")).alias("fe_fecha"),
        "hh_control",
        "id_it_ca",
        "id_vehiculo",
        "id_expedicion",
        F.col("t_hh_inicio").alias("hh_inicio"),
        F.col("t_hh_fin").alias("hh_fin"),
        F.col("t_kpi_cumplimiento_pc").alias("kpi_pc"),
        kpi_tv.alias("kpi_tv"),
        kpi_ve.alias("kpi_ve"),
        kpi_itd.cast("int").alias("kpi_itd"),
        kpi_ith.alias("kpi_ith"),
    )


def score_month() -> Column:
    """1 when all checkpoints were passed within the time limit, else 0; null without a vehicle."""
    return (
        F.when(F.col("id_vehiculo").isNull(), _null("int"))
        .when((F.col("kpi_pc") == 1) & F.coalesce(F.col("kpi_tv") <= 1, F.lit(False)), F.lit(1))
        .otherwise(F.lit(0))
    )


def score_day() -> Column:
    """As the month score, also requiring an operating day."""
    ok = (F.col("kpi_pc") == 1) & F.coalesce(F.col("kpi_tv") <= 1, F.lit(False)) & F.coalesce(
        F.col("kpi_itd") == 1, F.lit(False)
    )
    return F.when(F.col("id_vehiculo").isNull(), _null("int")).when(ok, F.lit(1)).otherwise(F.lit(0))


def score_timetable() -> Column:
    """Punctuality score: 1 within tolerance, falling linearly to 0 at twice the tolerance."""
    passes = (F.col("kpi_pc") == 1) & F.coalesce(F.col("kpi_tv") <= 1, F.lit(False))
    x = F.abs(F.col("kpi_ith"))
    graded = F.when(x <= 1, F.lit(1.0)).when(x >= 2, F.lit(0.0)).otherwise(F.lit(2.0) - x)
    return (
        F.when(F.col("id_vehiculo").isNull(), _null("double"))
        .when(~passes, F.lit(0.0))
        .when(F.col("kpi_ith").isNull(), F.lit(0.0))
        .otherwise(graded)
    )


def failure_reason() -> Column:
    """First failed rule of a row, as stored in the indicator table."""
    return (
        F.when(F.col("kpi_pc") < 1, F.lit("No cumple Puntos de Control"))
        .when(F.col("kpi_tv") > 1, F.lit("No cumple Tiempo de Viaje"))
        .when(F.col("kpi_ve") == 0, F.lit("No cumple Vehículo"))
        .when(F.abs(F.col("kpi_ith")) >= 2, F.lit("No cumple Itinerario"))
    )


def score_indicators(ledger: DataFrame) -> DataFrame:
    """The stored indicator table: KPIs, scores and reasons, times as HH:MM:SS text."""
    reason = failure_reason()
    return ledger.select(
        "dataset_name",
        "dataset_table_name",
        "id_contrato",
        "id_servicio",
        "id_sentido",
        "fe_fecha",
        time_of_day(F.col("hh_control")).alias("hh_control"),
        "id_vehiculo",
        time_of_day(F.col("hh_inicio")).alias("hh_inicio"),
        time_of_day(F.col("hh_fin")).alias("hh_fin"),
        "kpi_pc",
        "kpi_tv",
        "kpi_ve",
        "kpi_itd",
        "kpi_ith",
        score_month().alias("kpi_cumplimiento_mes"),
        reason.alias("rn_estado_mes"),
        score_day().alias("kpi_cumplimiento_dia"),
        reason.alias("rn_estado_dia"),
        score_timetable().alias("kpi_cumplimiento_horario"),
        reason.alias("rn_estado_horario"),
    )


def vehicle_weighted_scores(indicators: DataFrame) -> DataFrame:
    """Legacy variant: each score is capped by ``kpi_ve``, so an unrostered bus earns 0."""

    def capped(name: str) -> Column:
        score = F.col(name).cast("double")
        return F.when(score.isNull() | F.col("kpi_ve").isNull(), _null("double")).otherwise(
            F.least(score, F.col("kpi_ve"))
        ).alias(name)

    return indicators.select(
        "dataset_name",
        "id_servicio",
        "id_sentido",
        "fe_fecha",
        "hh_control",
        "id_vehiculo",
        "hh_inicio",
        "kpi_ve",
        capped("kpi_cumplimiento_mes"),
        capped("kpi_cumplimiento_dia"),
        capped("kpi_cumplimiento_horario"),
    )


def capped_compliance(ledger: DataFrame) -> DataFrame:
    """Share of programmed departures achieved per line and direction, by month, day and timetable.

    Surplus trips of a day can't make up for departures missed on another:
    a day's passing trips count up to that day's departures (``sobreoferta`` adds up
    what is cut off), a month's up to the month's. An extra trip fills no scheduled
    time, so it adds nothing to the timetable score. Each departure and each extra
    trip counts once, however often a roster repeats it.
    """
    line = ["dataset_name", "id_servicio", "id_sentido"]
    once = ledger.dropDuplicates(["dataset_name", "id_it_ca", "id_vehiculo", "id_expedicion"])
    slot = F.col("id_it_ca").isNotNull()
    days = once.groupBy(*line, "fe_fecha").agg(
        F.max("id_contrato").alias("id_contrato"),
        F.count_if(slot).alias("_slots"),
        F.coalesce(F.sum(score_month()), F.lit(0)).alias("_month"),
        F.coalesce(F.sum(score_day()), F.lit(0)).alias("_day"),
        F.coalesce(F.sum(F.when(slot, score_timetable())), F.lit(0.0)).alias("_timetable"),
    )
    totals = days.groupBy(*line).agg(
        F.max("id_contrato").alias("id_contrato"),
        F.sum("_slots").alias("programadas"),
        F.least(F.sum("_month"), F.sum("_slots")).alias("logradas_mes"),
        F.sum(F.least("_day", "_slots")).alias("logradas_dia"),
        F.sum("_timetable").alias("logradas_horario"),
        F.sum(F.greatest(F.col("_day") - F.col("_slots"), F.lit(0))).alias("sobreoferta"),
    )

    def share(kind: str) -> Column:
        achieved = F.when(F.col("programadas") > 0, F.col(f"logradas_{kind}") / F.col("programadas"))
        return achieved.alias(f"cumplimiento_{kind}")

    return totals.select(
        "dataset_name", "id_contrato", *line[1:], "programadas", "logradas_mes", "logradas_dia", "logradas_horario",
        "sobreoferta", share("mes"), share("dia"), share("horario"),
    )
