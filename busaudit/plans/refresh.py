"""Runs that store their results: full, incremental, retried and manual.

Every run replaces the stored rows of its own batches and writes the run history
last. A run that stops before the end leaves its batches pending, and a restart
rewrites the same partitions without duplicating rows. The history stored by
earlier runs, where there is one, takes the place of the given ``run_history``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busaudit.functions.windows import small_table
from busaudit.operators import batches, history, reports
from busaudit.plans.stages import IndicatorStage, TripStage, indicator_stage
from busaudit.rules import PRODUCTION, Rules
from busaudit.schemas import INDICATOR_COLUMNS, INDICATORS, MONTHLY_REPORT, PASSAGE_COLUMNS, TRIP_COLUMNS, TRIPS
from busaudit.sources import sinks
from busaudit.sources.tables import Tables


@dataclass(frozen=True)
class OutputPaths:
    """Where the stored tables of a deployment live."""

    root: str

    @property
    def trips(self) -> str:
        return f"{self.root}/trips"

    @property
    def passages(self) -> str:
        return f"{self.root}/passages"

    @property
    def indicators(self) -> str:
        return f"{self.root}/indicators"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    @property
    def monthly_report(self) -> str:
        return self.report("monthly_compliance_report")

    @property
    def history(self) -> str:
        return f"{self.root}/run_history"


def batch_scope_for(tables: Tables, names: DataFrame) -> DataFrame:
    """Scope rows (contract, period, stored table) of the named batches."""
    names = small_table(names.select("dataset_name").distinct())
    scope = batches.batch_scope(tables.gps_pings.join(names, "dataset_name", "left_semi"), tables.batch_manifest)
    return names.join(scope, "dataset_name", "left")


def _status(tables: Tables, scope: DataFrame, trip_counts: DataFrame) -> DataFrame:
    checks = batches.check_contracts(scope, tables.base_plans, tables.checkpoints)
    return history.batch_status(scope, checks, batches.max_radius(tables.checkpoints), trip_counts)


def stage_status(stage: TripStage) -> DataFrame:
    """Trip and indicator stage outcomes of every batch in the stage's scope."""
    return _status(stage.tables, stage.all_batches, stage.trip_counts)


def manifest_outcomes(status: DataFrame, manifest: DataFrame) -> DataFrame:
    """Stage outcomes with the stored table and upload time of their batch."""
    m = manifest.select(
        F.col("name").alias("dataset_name"),
        F.col("table_name").alias("dataset_db_table"),
        F.col("last_updated").alias("dataset_last_updated"),
    )
    return status.join(m, "dataset_name", "left")


def with_stored_history(tables: Tables, out: OutputPaths) -> Tables:
    """The tables with the run history that earlier runs stored in ``out``, if any."""
    stored = sinks.read_history(tables.run_history.sparkSession, out.history)
    return tables if stored is None else replace(tables, run_history=stored)


def record(tables: Tables, status: DataFrame, out: OutputPaths) -> DataFrame:
    """Merge stage outcomes into the stored history; returns its new version."""
    known = with_stored_history(tables, out).run_history
    return sinks.write_history(history.upsert_history(known, manifest_outcomes(status, tables.batch_manifest)), out.history)


# --- one stage over every batch ------------------------------------------------------


def _store_trips(stage: TripStage, out: OutputPaths, names: DataFrame) -> None:
    """Replace the stored trips and passages of the named batches."""
    sinks.write_trips(
        stage.trips.join(names, "dataset_name", "left_semi").select(*TRIP_COLUMNS), out.trips, names
    )
    sinks.write_passages(
        stage.passages.join(names, "dataset_name", "left_semi").select(*PASSAGE_COLUMNS), out.passages, names
    )


def store_trip_stage(stage: TripStage, out: OutputPaths) -> None:
    """Store trips and passages of every valid batch and record its trip outcome."""
    _store_trips(stage, out, stage.scope.select("dataset_name"))
    record(stage.tables, stage_status(stage).where(F.col("query_id") == history.TRIP_STAGE), out)


def store_indicator_stage(stage: TripStage, out: OutputPaths) -> DataFrame:
    """Store the indicators of every valid batch and record its outcome; returns the stored rows."""
    rows = indicator_stage(stage).indicators.select(*INDICATOR_COLUMNS)
    sinks.write_indicators(rows, out.indicators, stage.scope.select("dataset_name"))
    record(stage.tables, stage_status(stage).where(F.col("query_id") == history.INDICATOR_STAGE), out)
    return sinks.read_batches(rows.sparkSession, out.indicators, rows.schema)


def store_reports(stage: TripStage, out: OutputPaths) -> DataFrame:
    """Derive and store the monthly report of every batch in the stage's scope.

    A batch whose indicator stage fails keeps its earlier report. Returns one
    outcome per batch with the number of report rows stored (``filas``).
    """
    scored = stage_status(stage).where(F.col("query_id") == history.INDICATOR_STAGE).select("dataset_name", "status")
    scored = small_table(scored, reliable=True)
    succeeded = scored.where(F.col("status") == history.SUCCESS).select("dataset_name")
    rows = reports.monthly_compliance_report(indicator_stage(stage).indicators)
    sinks.write_batches(rows, out.monthly_report, succeeded)
    counts = (
        stored_reports(stage.tables, out)
        .join(succeeded, "dataset_name", "left_semi")
        .groupBy("dataset_name")
        .agg(F.count(F.lit(1)).alias("filas"))
    )
    outcomes = scored.join(counts, "dataset_name", "left").select(
        "dataset_name",
        F.lit(history.REPORT_STAGE).alias("query_id"),
        "status",
        F.coalesce("filas", F.lit(0)).alias("filas"),
    )
    info = F.when(F.col("status") == history.SUCCESS, F.format_string("%d row(s) were added", "filas")).otherwise(
        F.lit("Indicator query failed")
    )
    record(stage.tables, outcomes.withColumn("query_output_info", info), out)
    return manifest_outcomes(outcomes, stage.tables.batch_manifest).select(
        "dataset_name",
        "dataset_db_table",
        F.lit(history.STAGE_NAMES[history.REPORT_STAGE]).alias("query_type"),
        "query_id",
        "status",
        "filas",
        "dataset_last_updated",
    )


def stored_reports(tables: Tables, out: OutputPaths) -> DataFrame:
    """Stored monthly reports of all batches."""
    return sinks.read_batches(tables.gps_pings.sparkSession, out.monthly_report, MONTHLY_REPORT)


def backfill_reports(tables: Tables, out: OutputPaths, rules: Rules = PRODUCTION, prefix: str = "MTT") -> DataFrame:
    """Derive the monthly report of every uploaded batch, whatever the history says."""
    names = tables.batch_manifest.where(F.col("name").startswith(prefix)).select(F.col("name").alias("dataset_name"))
    return store_reports(TripStage(tables, rules, scope_override=batch_scope_for(tables, names)), out)


# --- selected batches ----------------------------------------------------------------


def _run(tables: Tables, out: OutputPaths, full: DataFrame, retry: DataFrame, rules: Rules) -> DataFrame:
    """Run both stages for ``full`` and only the second for ``retry``.

    The second stage starts from the stored trips. A batch to retry whose trips
    are not in ``out`` gets them stored first. Batches that fail their contract
    check keep their old outputs; the others have every output replaced, even by
    an empty result. Returns the names of the batches that were scored; the
    caller records the outcomes of ``_outcomes`` last.
    """
    spark = tables.gps_pings.sparkSession
    kept = sinks.read_batches(spark, out.trips, TRIPS).select("dataset_name").distinct()
    rebuilt = small_table(full.unionByName(retry.join(kept, "dataset_name", "left_anti")), reliable=True)
    stage = TripStage(tables, rules, scope_override=batch_scope_for(tables, rebuilt))
    checks = batches.check_contracts(stage.all_batches, tables.base_plans, tables.checkpoints)
    passed = small_table(
        checks.where(~F.col("falta_po") & ~F.col("falta_pc")).select("dataset_name"), within=stage.all_batches
    )
    _store_trips(stage, out, passed)

    scored = small_table(passed.unionByName(retry).distinct())
    scope = small_table(batch_scope_for(tables, scored), reliable=True)
    valid = small_table(batches.valid_batches(scope, tables.base_plans, tables.checkpoints), within=scope)
    scoring = IndicatorStage(tables, sinks.read_trips(spark, out.trips, valid), valid, rules)
    sinks.write_indicators(scoring.indicators.select(*INDICATOR_COLUMNS), out.indicators, scored)
    return scored


def _outcomes(tables: Tables, out: OutputPaths, full: DataFrame, retry: DataFrame) -> DataFrame:
    """Both outcomes of the batches in ``full``, the second stage's of those in ``retry``."""
    spark = tables.gps_pings.sparkSession
    counts = sinks.read_batches(spark, out.trips, TRIPS).groupBy("dataset_name").agg(F.count(F.lit(1)).alias("n_trips"))
    scope = small_table(batch_scope_for(tables, full.unionByName(retry)), reliable=True)
    status = _status(tables, scope, counts)
    second = status.where(F.col("query_id") == history.INDICATOR_STAGE).join(retry, "dataset_name", "left_semi")
    return status.join(full, "dataset_name", "left_semi").unionByName(second)


def _retries(tables: Tables, prefix: str, stages: str = "true") -> DataFrame:
    """Batches that need no full run but have a failed later stage among ``stages``."""
    failed = history.pending_stages(tables.batch_manifest, tables.run_history, prefix).where(stages)
    return small_table(failed.select("dataset_name").distinct(), reliable=True)


def refresh(tables: Tables, out: OutputPaths, rules: Rules = PRODUCTION, prefix: str = "MTT") -> DataFrame:
    """Run one incremental pass and return the run history after it.

    Processes new, re-uploaded and failed batches, and scores those again in which
    only a later stage failed, be it the scoring or a report. A second pass selects only the batches that failed again.
    """
    tables = with_stored_history(tables, out)
    pending = history.pending_batches(tables.batch_manifest, tables.run_history, prefix)
    full = small_table(pending.select("dataset_name"), reliable=True)
    retry = _retries(tables, prefix)
    scored = _run(tables, out, full, retry, rules)
    spark = tables.gps_pings.sparkSession
    indicators = sinks.read_batches(spark, out.indicators, INDICATORS).join(scored, "dataset_name", "left_semi")
    sinks.write_batches(reports.monthly_compliance_report(indicators), out.monthly_report, scored)
    return record(tables, _outcomes(tables, out, full, retry), out)


def retry_indicators(tables: Tables, out: OutputPaths, rules: Rules = PRODUCTION, prefix: str = "MTT") -> DataFrame:
    """Score again the batches whose only failed stage is scoring, from their stored trips.

    Replaces their indicators, records the outcome and returns the new rows.
    Stored trips and passages stay as they are.
    """
    tables = with_stored_history(tables, out)
    retry = _retries(tables, prefix, f"query_id = {history.INDICATOR_STAGE}")
    none = retry.limit(0)
    _run(tables, out, none, retry, rules)
    record(tables, _outcomes(tables, out, none, retry), out)
    stored = sinks.read_batches(tables.gps_pings.sparkSession, out.indicators, INDICATORS)
    return stored.join(retry, "dataset_name", "left_semi")


def largest_batch(tables: Tables) -> DataFrame:
    """The manifest batch with the most pings (ties by smallest name), as a one-row frame."""
    sizes = (
        tables.gps_pings.groupBy("dataset_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(tables.batch_manifest.select(F.col("name").alias("dataset_name")), "dataset_name", "left_semi")
    )
    return sizes.orderBy(F.col("_n").desc(), F.col("dataset_name").asc()).limit(1).select("dataset_name")


def rerun_batch(tables: Tables, names: DataFrame, out: OutputPaths, rules: Rules = PRODUCTION) -> DataFrame:
    """Recompute both stages for the named batches whatever the history says.

    Replaces the batches' stored trips, passages and indicators, records both
    outcomes and returns the stored trips.
    """
    names = small_table(names.select("dataset_name").distinct(), reliable=True)
    _run(tables, out, names, names.limit(0), rules)
    record(tables, _outcomes(tables, out, names, names.limit(0)), out)
    stored = sinks.read_batches(tables.gps_pings.sparkSession, out.trips, TRIPS)
    return stored.join(names, "dataset_name", "left_semi")
