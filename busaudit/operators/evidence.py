"""What the pings and trips say about departures that no trip served."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busaudit.functions.windows import top1
from busaudit.operators.calendars import ROUTE
from busaudit.operators.matching import ROUTE_DAY, TRIP

TRACE = ["id_vehiculo", "id_expedicion", "hh_inicio", "kpi_cumplimiento_pc", "motivo"]


def departure_traces(rejected: DataFrame, stored: DataFrame, matches: DataFrame) -> DataFrame:
    """Trips that no slot uses: rejected ones with their reason, and stored ones without."""
    free = stored.join(matches.select(*TRIP), TRIP, "left_anti").withColumn("motivo", F.lit(None).cast("string"))
    columns = ["dataset_name", *ROUTE, *TRACE]
    return rejected.select(*columns).unionByName(free.select(*columns))


def missed_departure_evidence(missed: DataFrame, traces: DataFrame) -> DataFrame:
    """The trace of a bus nearest to each missed departure, on its route and day.

    ``causa`` tells a departure that nothing came near ('sin rastro') from a trip
    that a rule rejected ('rechazada', with ``motivo``), one that skipped
    checkpoints ('incompleta') and one that matching left over ('sin asignar').
    Departures and traces are sorted together once: the nearest trace is the last
    before a departure or the first after it. Of equally near ones the earlier
    start wins, then the smaller plate and trip number.
    """
    trace = F.struct(*[F.col(c) for c in TRACE])
    starts = top1(
        traces.withColumn("fe_fecha", F.to_date("hh_inicio")),
        [*ROUTE_DAY, "hh_inicio"],
        [F.col("id_vehiculo").asc(), F.col("id_expedicion").asc()],
    ).select(*ROUTE_DAY, F.col("hh_inicio").alias("_at"), trace.alias("_trace"))
    slot_columns = [c for c in missed.columns if c not in ROUTE_DAY]
    slots = missed.select(*ROUTE_DAY, F.col("hh_control").alias("_at"), F.struct(*slot_columns).alias("_slot"))
    # A trace that starts at the very time of a departure sorts before it.
    merged = slots.unionByName(starts, allowMissingColumns=True)
    order = Window.partitionBy(*ROUTE_DAY).orderBy(F.col("_at"), F.col("_trace").isNull())
    merged = merged.withColumns(
        {
            "_before": F.last("_trace", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)),
            "_after": F.last("_trace", ignorenulls=True).over(
                Window.partitionBy(*ROUTE_DAY)
                .orderBy(F.col("_at").desc(), F.col("_trace").isNotNull())
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    ).where(F.col("_slot").isNotNull())

    def apart(side: str):
        return F.abs(F.timestamp_diff("MICROSECOND", F.col("_at"), F.col(f"{side}.hh_inicio")))

    nearer = F.when(F.coalesce(apart("_after") < apart("_before"), F.col("_before").isNull()), F.col("_after"))
    found = merged.select(*ROUTE_DAY, "_slot.*", F.coalesce(nearer, F.col("_before")).alias("_trace"))
    cause = (
        F.when(F.col("_trace").isNull(), "sin rastro")
        .when(F.col("_trace.motivo").isNotNull(), "rechazada")
        .when(F.col("_trace.kpi_cumplimiento_pc") < 1, "incompleta")
        .otherwise("sin asignar")
    )
    offset = F.timestamp_diff("MICROSECOND", F.col("hh_control"), F.col("_trace.hh_inicio")) / F.lit(60_000_000.0)
    return found.select(
        "dataset_name",
        "id_it_ca",
        "id_contrato",
        "fe_fecha",
        *ROUTE,
        "hh_control",
        cause.alias("causa"),
        "_trace.motivo",
        "_trace.id_vehiculo",
        "_trace.id_expedicion",
        "_trace.hh_inicio",
        "_trace.kpi_cumplimiento_pc",
        offset.alias("desfase_min"),
    )
