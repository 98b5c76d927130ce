"""How many buses are needed, driving and authorised at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busaudit.functions.timeutil import plus_minutes
from busaudit.operators.calendars import period_days
from busaudit.operators.geofence import VEHICLE

DAY = ["dataset_name", "fe_fecha"]


def _by_day(intervals: DataFrame) -> DataFrame:
    """Cut intervals (``desde``, ``hasta``) at midnight; empty ones are left out."""
    last = F.to_date(F.col("hasta") - F.expr("INTERVAL 0.000001 SECOND"))
    days = intervals.where("desde < hasta").withColumn("fe_fecha", F.explode(F.sequence(F.to_date("desde"), last)))
    midnight = F.col("fe_fecha").cast("timestamp_ntz")
    return days.withColumns(
        {
            "desde": F.greatest("desde", midnight),
            "hasta": F.least("hasta", F.date_add("fe_fecha", 1).cast("timestamp_ntz")),
        }
    )


def _peak(intervals: DataFrame, name: str) -> DataFrame:
    """The largest number of intervals open at one instant of each day, and the first such instant.

    Starts and ends are added up per instant before the running count, so an interval
    that ends where another starts does not overlap it.
    """
    steps = F.array(
        F.struct(F.col("desde").alias("at"), F.lit(1).alias("step")), F.struct(F.col("hasta").alias("at"), F.lit(-1).alias("step"))
    )
    changes = intervals.select(*DAY, F.inline(steps)).groupBy(*DAY, "at").agg(F.sum("step").alias("step"))
    order = Window.partitionBy(*DAY).orderBy("at")
    counted = changes.withColumn("open", F.sum("step").over(order))
    first = F.min(F.struct((-F.col("open")).alias("order"), "at"))
    return counted.groupBy(*DAY).agg(F.max("open").alias(name), first["at"].alias(f"hora_{name}"))


def _merged(intervals: DataFrame) -> DataFrame:
    """Join a vehicle's overlapping intervals of a day, so that it counts once."""
    order = Window.partitionBy(*VEHICLE, "fe_fecha").orderBy("desde", "hasta")
    so_far = F.max("hasta").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = intervals.withColumn("_new", F.coalesce(F.col("desde") > so_far, F.lit(True)).cast("int"))
    runs = apart.withColumn("_run", F.sum("_new").over(order))
    return runs.groupBy(*VEHICLE, "fe_fecha", "_run").agg(F.min("desde").alias("desde"), F.max("hasta").alias("hasta"))


def peak_fleet(scope: DataFrame, slots: DataFrame, trips: DataFrame, fleet: DataFrame) -> DataFrame:
    """Per batch and day: buses the timetable needs at once, buses on trips at once, buses authorised.

    A departure needs a bus from its time until its travel-time limit. Departures
    of one line, direction and time count once, with the longest limit.
    """
    needed = (
        slots.where("operacion_programada = 1")
        .groupBy("dataset_name", "id_servicio", "id_sentido", F.col("hh_control").alias("desde"))
        .agg(F.max("t_max").alias("t_max"))
        .withColumn("hasta", plus_minutes(F.col("desde"), F.col("t_max")))
    )
    driven = trips.select(*VEHICLE, F.col("hh_inicio").alias("desde"), F.col("hh_fin").alias("hasta"))
    authorised = fleet.groupBy(*DAY).agg(F.count_distinct("id_vehiculo").alias("autorizados"))
    return (
        period_days(scope)
        .select(*DAY)
        .join(_peak(_by_day(needed), "requeridos"), DAY, "left")
        .join(_peak(_merged(_by_day(driven)), "observados"), DAY, "left")
        .join(authorised, DAY, "left")
        .select(
            *DAY,
            F.coalesce("requeridos", F.lit(0)).alias("requeridos"),
            "hora_requeridos",
            F.coalesce("observados", F.lit(0)).alias("observados"),
            "hora_observados",
            F.coalesce("autorizados", F.lit(0)).alias("autorizados"),
        )
    )
