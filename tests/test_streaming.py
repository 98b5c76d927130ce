"""Streaming jobs fed with shuffled ping files in several micro-batches, with a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from busaudit import jobs
from busaudit.operators import geofence
from busaudit.plans.stages import trip_stage
from busaudit.schemas import INPUT_SCHEMAS
from busaudit.sources.tables import Tables
from busaudit.streaming import pings as stream


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    """The smallest sample's pings written as three files of shuffled rows."""
    root = f"{data_dir}/sf0.001"
    tables = Tables.load(spark, root)
    shuffled = tables.gps_pings.withColumn("_k", F.rand(5)).orderBy("_k").drop("_k")
    chunks = shuffled.randomSplit([1.0, 1.0, 1.0], seed=3)
    staging = tempfile.mkdtemp(prefix="feed-")
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{staging}/part{i}")
    inbox = tempfile.mkdtemp(prefix="inbox-")
    return tables, staging, inbox


def _deliver(staging, inbox, i):
    folder = f"{staging}/part{i}"
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.link(f"{folder}/{name}", f"{inbox}/chunk{i}.parquet")


def test_batches_that_arrive_after_the_start_give_hits(spark, data_dir):
    tables = Tables.load(spark, f"{data_dir}/sf0.001")
    out = tempfile.mkdtemp(prefix="hits-")
    process = stream._emit_hits(tables.with_gps(tables.gps_pings.limit(0)), out)
    process(tables.gps_pings, 0)
    process(tables.gps_pings.limit(0), 1)
    hit = [name for name in stream.HIT_COLUMNS if name not in ("lon", "lat")]
    expected = geofence.expand_runs(trip_stage(tables, validate=False).hits).select(*hit)
    got = stream.current_hits(spark, out).select(*hit)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_late_ping_of_an_earlier_month_withdraws_hits(spark, data_dir):
    tables = Tables.load(spark, f"{data_dir}/sf0.001")
    out = tempfile.mkdtemp(prefix="withdrawn-")
    process = stream._emit_hits(tables, out)
    process(tables.gps_pings, 0)
    busiest = stream.current_hits(spark, out).groupBy("dataset_name").count().orderBy(F.desc("count")).first()[0]
    # Made up for the test: a ping of an earlier month moves the batch's period.
    early = F.col("gps_fecha_hora_chile") - F.expr("INTERVAL 70 DAYS")
    late = tables.gps_pings.where(F.col("dataset_name") == busiest).limit(1).withColumn("gps_fecha_hora_chile", early)
    process(late, 1)
    hit = [name for name in stream.HIT_COLUMNS if name not in ("lon", "lat")]
    batch = trip_stage(tables.with_gps(tables.gps_pings.unionByName(late)), validate=False)
    expected = geofence.expand_runs(batch.hits).select(*hit)
    got = stream.current_hits(spark, out).select(*hit)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


@pytest.fixture(scope="module")
def folders(spark, data_dir):
    """The smallest sample with every table as a folder of files."""
    root = tempfile.mkdtemp(prefix="folders-")
    for name in (*INPUT_SCHEMAS, "late_pings"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_feed_health_job,
        jobs.stream_trip_detection_job,
        jobs.stream_geofence_hits_job,
        jobs.stream_trip_revisions_job,
    ],
)
def test_streams_read_tables_that_are_folders(spark, data_dir, folders, job):
    found = sorted(map(str, job(spark, folders).collect()))
    assert found and found == sorted(map(str, job(spark, f"{data_dir}/sf0.001").collect()))
