"""Typed readers for GPS batches, the operating plan and run bookkeeping."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busaudit.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{root}/{name}.parquet")


def project_gps(raw: DataFrame, vehicles: Column | None = None) -> DataFrame:
    """Plate, local wall-clock time, its date and position of every ping.

    No date, contract or position filter and no deduplication: repeats and
    null positions flow on, as the later steps depend on them. ``vehicles``
    is an optional boolean condition on ``ppu`` (for example ``isin``).
    """
    if vehicles is not None:
        raw = raw.where(vehicles)
    return raw.select(
        "dataset_name",
        "servicio",
        F.col("ppu").alias("id_vehiculo"),
        F.col("gps_fecha_hora_chile").alias("fechahora_local"),
        F.to_date("gps_fecha_hora_chile").alias("fe_fecha"),
        F.col("gps_longitud").alias("lon"),
        F.col("gps_latitud").alias("lat"),
    )


def read_gps(spark: SparkSession, root: str, vehicles: Column | None = None) -> DataFrame:
    """Read the GPS batches with a declared schema and project them."""
    return project_gps(read_table(spark, root, "gps_pings"), vehicles)


@dataclass(frozen=True)
class Tables:
    """The raw inputs of one run: GPS batches, plan tables and bookkeeping."""

    gps_pings: DataFrame
    base_plans: DataFrame
    plan_exceptions: DataFrame
    checkpoints: DataFrame
    timetables: DataFrame
    rosters: DataFrame
    batch_manifest: DataFrame
    run_history: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(**{name: read_table(spark, root, name) for name in INPUT_SCHEMAS})

    def with_gps(self, gps_pings: DataFrame) -> "Tables":
        values = {name: getattr(self, name) for name in INPUT_SCHEMAS}
        values["gps_pings"] = gps_pings
        return Tables(**values)


# DuckDB statement over the pings registered as ``gps_pings``, stating what
# ``read_gps`` returns.
READ_GPS_SQL = """
SELECT dataset_name, servicio, ppu AS id_vehiculo, gps_fecha_hora_chile AS fechahora_local,
       CAST(gps_fecha_hora_chile AS DATE) AS fe_fecha, gps_longitud AS lon, gps_latitud AS lat
FROM gps_pings
"""
