"""Structured Streaming jobs over single pings: fence hits and feed health.

* ``start_geofence_hits``: each micro-batch is tested against the circles in force
  for its batches. Where it changes a batch's contract or month, the batch's
  earlier hits no longer hold: all its stored pings are tested again.
* ``start_feed_health``: pings, pings without position and repeated pings per
  (batch, plate, hour), counted again from the stored pings for each hour that a
  micro-batch touches.

``current_hits`` and ``current_health`` read the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from busaudit.functions.geo import cell_of, ellipsoid_distance
from busaudit.functions.timeutil import full_hour
from busaudit.functions.windows import small_table
from busaudit.operators import batches, calendars, geofence
from busaudit.plans.stages import TripStage
from busaudit.schemas import GPS_PINGS
from busaudit.sources.tables import Tables, project_gps
from busaudit.streaming import store

HIT_COLUMNS = (
    "dataset_name", "id_vehiculo", "fechahora_local", "lon", "lat", "id_pc", "id_servicio", "id_sentido", "n_pc"
)
#: What the circles that apply to a batch depend on.
SCOPE = ["dataset_name", "id_contrato", "fe_ini", "fe_fin"]
RESTARTS = StructType([GPS_PINGS["dataset_name"]])
DAILY_PINGS = StructType([*GPS_PINGS.fields, StructField("dia", DateType())])
HOUR = ["dataset_name", "id_vehiculo", "hora"]


def _start(pings: DataFrame, process, checkpoint: str, once: bool) -> StreamingQuery:
    writer = pings.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer).start()


# --- geofence hits -------------------------------------------------------------------


def stream_hits(pings: DataFrame, tables: Tables, scope: DataFrame) -> DataFrame:
    """Hits of pings against the circles in force on their date."""
    stage = TripStage(tables, validate=False, scope_override=scope)
    sets = small_table(calendars.checkpoint_sets_in_force(stage.calendar))
    cells = small_table(geofence.fence_cells(stage.calendar, tables.checkpoints))
    located = (
        project_gps(pings)
        .where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .withColumns({"cx": cell_of(F.col("lon")), "cy": cell_of(F.col("lat"))})
    )
    pairs = located.join(sets, ["dataset_name", "fe_fecha"]).join(cells, ["id_contrato", "id_pc", "cx", "cy"])
    inside = ellipsoid_distance(F.col("lon"), F.col("lat"), F.col("pc_lon"), F.col("pc_lat")) <= F.col("radio")
    return pairs.where(inside).select(*HIT_COLUMNS)


def _emit_hits(tables: Tables, out: str):
    spark = tables.gps_pings.sparkSession

    def process(batch: DataFrame, epoch: int) -> None:
        store.append(batch, f"{out}/pings", epoch, "dataset_name")
        store.append(store.first_pings(batch), f"{out}/firsts", epoch)
        firsts = store.upto(spark, f"{out}/firsts", store.FIRST_PINGS, epoch)
        scope = small_table(batches.batch_scope(firsts, tables.batch_manifest), reliable=True)
        earlier = batches.batch_scope(firsts.where(F.col("epoch") < epoch), tables.batch_manifest)
        # Batches that had another contract or month when their hits were written.
        restarted = small_table(
            earlier.select(*SCOPE).subtract(scope.select(*SCOPE)).select("dataset_name"), reliable=True
        )
        received = store.upto(spark, f"{out}/pings", GPS_PINGS, epoch)
        again = store.in_partitions(received, restarted, "dataset_name").drop("epoch")
        pings = batch.join(restarted, "dataset_name", "left_anti").unionByName(again)
        store.append(stream_hits(pings, tables, scope), f"{out}/hits", epoch)
        store.append(restarted, f"{out}/restarts", epoch)

    return process


def start_geofence_hits(pings: DataFrame, tables: Tables, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    return _start(pings, _emit_hits(tables, out), checkpoint, once)


def current_hits(spark: SparkSession, out: str) -> DataFrame:
    """Hits that hold now: of each batch, those since its pings were last tested from the start."""
    restarts = store.upto(spark, f"{out}/restarts", RESTARTS).groupBy("dataset_name").agg(F.max("epoch").alias("_since"))
    hits = spark.read.parquet(f"{out}/hits").join(restarts, "dataset_name", "left")
    return hits.where(F.col("_since").isNull() | (F.col("epoch") >= F.col("_since"))).select(*HIT_COLUMNS)


# --- feed health ---------------------------------------------------------------------------


def _with_hour(pings: DataFrame) -> DataFrame:
    return pings.withColumns({"id_vehiculo": F.col("ppu"), "hora": full_hour("gps_fecha_hora_chile")})


def feed_health(pings: DataFrame) -> DataFrame:
    """Per batch, plate and hour: pings, pings without position, and repeats of equal pings.

    Equal pings are counted once per task before they are shuffled, so a feed that
    repeats one ping any number of times is no hot group.
    """
    alike = _with_hour(pings).groupBy(*HOUR, *GPS_PINGS.fieldNames()[1:]).agg(F.count(F.lit(1)).alias("_n"))
    lost = F.col("gps_longitud").isNull() | F.col("gps_latitud").isNull()
    return alike.groupBy(*HOUR).agg(
        F.sum("_n").alias("pings"),
        F.sum(F.when(lost, F.col("_n")).otherwise(0)).alias("sin_posicion"),
        F.sum(F.col("_n") - 1).alias("repetidos"),
    )


def _count_hours(spark: SparkSession, out: str):
    def process(batch: DataFrame, epoch: int) -> None:
        arrived = batch.withColumn("dia", F.to_date("gps_fecha_hora_chile"))
        # Folders by day alone, as one for each batch and day would hold few pings;
        # in their order, those of one batch are found without reading the others.
        store.append(arrived.sortWithinPartitions("dia", "dataset_name"), f"{out}/pings", epoch, "dia")
        received = store.upto(spark, f"{out}/pings", DAILY_PINGS, epoch)
        days = store.in_partitions(received, arrived.select("dataset_name", "dia").distinct(), "dataset_name", "dia")
        touched = _with_hour(batch).select(*HOUR).distinct()
        pings = _with_hour(days).join(touched, HOUR, "left_semi").select(*GPS_PINGS.fieldNames())
        store.append(feed_health(pings), f"{out}/health", epoch)

    return process


def start_feed_health(pings: DataFrame, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    return _start(pings, _count_hours(pings.sparkSession, out), checkpoint, once)


def current_health(spark: SparkSession, out: str) -> DataFrame:
    """The latest counts of each (batch, plate, hour)."""
    latest = Window.partitionBy(*HOUR).orderBy(F.col("epoch").desc())
    counts = spark.read.parquet(f"{out}/health").withColumn("_r", F.row_number().over(latest))
    return counts.where("_r = 1").select(*HOUR, "pings", "sin_posicion", "repetidos")
