"""Timetable matching: pair driven trips with scheduled departure slots.

A trip and a slot can only pair on the same batch, route and day, so all
matching work is partitioned by (batch, route, day). The feasible pairs are
hash-partitioned on that key once; every round of mutual-nearest matching is
then a chain of windows on supersets of the key, with no further shuffle and
no self-join, so the plan grows linearly with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busaudit.functions.timeutil import plus_minutes
from busaudit.operators.calendars import ROUTE
from busaudit.rules import PRODUCTION, Rules

ROUTE_DAY = ["dataset_name", *ROUTE, "fe_fecha"]
SLOT = ["dataset_name", "id_it_ca"]
TRIP = ["dataset_name", "id_vehiculo", "id_expedicion"]
PAIR_COLUMNS = ["dataset_name", "id_it_ca", "id_vehiculo", "id_expedicion", "hh_control", "hh_inicio", "gap"]


def matchable_slots(slots: DataFrame) -> DataFrame:
    """Operating slots with both tolerances set."""
    return slots.where(
        (F.col("operacion_programada") == 1) & F.col("adelanto").isNotNull() & F.col("atraso").isNotNull()
    )


def match_candidates(slots: DataFrame, trips: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """Complete trips and operating slots of one route and day within the tolerance band.

    The start must lie in [slot - k x early, slot + k x late] minutes, both ends
    included; ``gap`` is the absolute distance in whole seconds. The route-day
    equi-join bounds the work by the slots and trips of one route and day.
    """
    s = matchable_slots(slots).select(
        *ROUTE_DAY, "id_it_ca", "hh_control", "adelanto", "atraso"
    )
    t = trips.where(F.col("kpi_cumplimiento_pc") == 1).select(
        "dataset_name", *ROUTE, F.to_date("hh_inicio").alias("fe_fecha"), "id_vehiculo", "id_expedicion", "hh_inicio"
    )
    k = F.lit(rules.match_factor)
    low = plus_minutes(F.col("hh_control"), -k * F.col("adelanto"))
    high = plus_minutes(F.col("hh_control"), k * F.col("atraso"))
    gap = F.abs(F.timestamp_diff("MICROSECOND", F.col("hh_control"), F.col("hh_inicio")))
    return (
        s.join(t, ROUTE_DAY)
        .where(F.col("hh_inicio").between(low, high))
        .select(*ROUTE_DAY, *PAIR_COLUMNS[1:-1], F.floor(gap / 1_000_000).cast("long").alias("gap"))
    )


def _proposal_order():
    return [F.col("gap").asc(), F.col("hh_inicio").asc(), F.col("id_vehiculo").asc(), F.col("id_expedicion").asc()]


def nearest_trip_per_slot(pairs: DataFrame) -> DataFrame:
    """Each slot proposes its nearest feasible trip, early or late."""
    w = Window.partitionBy(*ROUTE_DAY, "id_it_ca").orderBy(*_proposal_order())
    return pairs.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def match_round(pairs: DataFrame) -> DataFrame:
    """One round: slots propose, and each trip accepts its nearest proposer."""
    proposals = nearest_trip_per_slot(pairs)
    w = Window.partitionBy(*ROUTE_DAY, "id_vehiculo", "id_expedicion").orderBy("gap", "id_it_ca")
    return proposals.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def match_schedule(pairs: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """One-to-one assignment by a fixed number of mutual-nearest rounds.

    Each round runs ``match_round`` over the pairs whose slot and trip are
    both still free. The rounds are evaluated as windows over one
    route-day-partitioned frame: a pair's state (matched round, slot free,
    trip free) is carried in columns from round to round.
    """
    df = pairs.repartition(*ROUTE_DAY).withColumns(
        {"ronda": F.lit(None).cast("int"), "_slot_free": F.lit(True), "_trip_free": F.lit(True)}
    )
    by_slot = Window.partitionBy(*ROUTE_DAY, "id_it_ca")
    by_trip = Window.partitionBy(*ROUTE_DAY, "id_vehiculo", "id_expedicion")
    for k in range(1, rules.match_rounds + 1):
        active = F.col("_slot_free") & F.col("_trip_free")
        df = df.withColumn("_active", active)
        slot_rank = F.row_number().over(by_slot.orderBy(F.col("_active").desc(), *_proposal_order()))
        df = df.withColumn("_proposed", F.col("_active") & (slot_rank == 1))
        trip_rank = F.row_number().over(by_trip.orderBy(F.col("_proposed").desc(), "gap", "id_it_ca"))
        df = df.withColumn("_accepted", F.col("_proposed") & (trip_rank == 1))
        df = df.withColumns(
            {
                "ronda": F.when(F.col("_accepted"), F.lit(k)).otherwise(F.col("ronda")),
                "_slot_free": F.col("_slot_free") & ~F.max("_accepted").over(by_slot),
                "_trip_free": F.col("_trip_free") & ~F.max("_accepted").over(by_trip),
            }
        )
    return df.where(F.col("ronda").isNotNull()).select(*ROUTE_DAY, *PAIR_COLUMNS[1:], "ronda")


def unmatched_trips(trips: DataFrame, matches: DataFrame, profile: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """Stored trips matched to no slot whose coverage reaches the extra-trip threshold.

    They carry the day's operating flag and fallback limit of their route.
    """
    extra = trips.where(F.col("kpi_cumplimiento_pc") >= F.lit(rules.min_extra_coverage)).join(
        matches.select(*TRIP), TRIP, "left_anti"
    )
    day = profile.select(*ROUTE_DAY, "operacion_programada", "t_max")
    return extra.withColumn("fe_fecha", F.to_date("hh_inicio")).join(day, ROUTE_DAY, "left").select(
        "dataset_name",
        "dataset_table_name",
        "id_contrato",
        "id_expedicion",
        "id_pc",
        "id_vehiculo",
        "id_servicio",
        "id_sentido",
        "hh_inicio",
        "hh_fin",
        "kpi_cumplimiento_pc",
        "operacion_programada",
        "t_max",
    )


def missed_slots(slots: DataFrame, matches: DataFrame) -> DataFrame:
    """Operating slots that no trip served (including slots without tolerances)."""
    return slots.where(F.col("operacion_programada") == 1).join(
        matches.select(*SLOT), SLOT, "left_anti"
    )
