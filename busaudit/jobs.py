"""Ready-to-run jobs: each takes a Spark session and the folder holding the
input tables and returns the result DataFrame, ready to write or inspect.

Every job processes all batches in the folder together. Jobs that store their
results take an output folder and use a new one in the checkpoint folder if none
is named; only short lists of batch names reach the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busaudit.functions.windows import checkpoint_folder, materialize, small_table, stored
from busaudit.operators import (
    batches,
    calendars,
    evidence,
    fleet,
    geofence,
    history,
    legacy,
    matching,
    reports,
    scoring,
    tracks,
    trips,
)
from busaudit.plans import refresh, reporting
from busaudit.plans.stages import IndicatorStage, indicator_stage, rule_quirk_effects, trip_stage
from busaudit.sources import sinks
from busaudit.streaming import pings as stream
from busaudit.streaming import store
from busaudit.streaming import trips as trip_stream
from busaudit.rules import LEGACY
from busaudit.schemas import INDICATOR_COLUMNS, PASSAGE_COLUMNS, TRIP_COLUMNS, TRIPS
from busaudit.sources.tables import Tables, read_gps


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables.load(spark, root)


def _scope(t: Tables) -> DataFrame:
    return batches.batch_scope(t.gps_pings, t.batch_manifest)


# --- sources and batch profiling -------------------------------------------------


def read_gps_job(spark: SparkSession, root: str) -> DataFrame:
    """Every ping with plate, local time, date and position."""
    return read_gps(spark, root)


def batch_contract_job(spark: SparkSession, root: str) -> DataFrame:
    return batches.batch_contract(_tables(spark, root).gps_pings)


def batch_vehicles_job(spark: SparkSession, root: str) -> DataFrame:
    return batches.batch_vehicles(_tables(spark, root).gps_pings)


def batch_period_job(spark: SparkSession, root: str) -> DataFrame:
    return batches.batch_period(_tables(spark, root).gps_pings)


def max_radius_job(spark: SparkSession, root: str) -> DataFrame:
    return batches.max_radius(_tables(spark, root).checkpoints)


def check_contracts_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return batches.check_contracts(_scope(t), t.base_plans, t.checkpoints)


def gps_quality_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return batches.gps_quality_profile(_tables(spark, root).gps_pings)


def unknown_vehicles_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return batches.unknown_vehicles(t.gps_pings, t.rosters)


def approx_distinct_vehicles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct plates per contract value and day (HyperLogLog++, 1% error)."""
    gps = _tables(spark, root).gps_pings
    return (
        gps.where(F.col("servicio").isNotNull())
        .groupBy("servicio", F.to_date("gps_fecha_hora_chile").alias("fe_fecha"))
        .agg(F.approx_count_distinct("ppu", 0.01).cast("double").alias("vehiculos_aprox"))
    )


# --- calendars -------------------------------------------------------------------


def base_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return calendars.base_calendar(t.base_plans, _scope(t))


def effective_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return calendars.plan_calendar(t, _scope(t))


def checkpoint_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return calendars.checkpoint_calendar(calendars.plan_calendar(t, _scope(t)), t.checkpoints)


def route_terminals_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return calendars.route_terminals(calendars.plan_calendar(t, _scope(t)), t.checkpoints)


def route_time_limits_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return calendars.route_time_limits(calendars.plan_calendar(t, _scope(t)), t.timetables)


def timetable_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return calendars.timetable_calendar(calendars.plan_calendar(t, _scope(t)), t.timetables)


def fleet_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return calendars.fleet_calendar(calendars.plan_calendar(t, _scope(t)), t.rosters)


def service_day_profile_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    slots = calendars.timetable_calendar(calendars.plan_calendar(t, _scope(t)), t.timetables)
    return calendars.service_day_profile(slots)


def plan_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    scope = _scope(t)
    return calendars.plan_gaps(scope, calendars.plan_calendar(t, scope))


def dangling_plan_versions_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return calendars.dangling_plan_versions(t.base_plans, t.plan_exceptions, t.timetables, t.checkpoints, t.rosters)


def scoped_plan_rows_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return calendars.scoped_plan_rows(t, _scope(t))


# --- geofence events ----------------------------------------------------------------


def _all_batch_stage(spark: SparkSession, root: str):
    """Event steps for every batch with a known contract and period.

    The event-level views do not require the contract to pass validation;
    a batch without plans simply has no circles.
    """
    return trip_stage(_tables(spark, root), validate=False)


def _stored_stage(spark: SparkSession, root: str):
    """Stage one as stored: only batches that pass the contract checks."""
    return trip_stage(_tables(spark, root))


def sequence_pings_job(spark: SparkSession, root: str) -> DataFrame:
    return geofence.sequence_pings(read_gps(spark, root)).select(
        "dataset_name", "id_vehiculo", "id_gps", "fechahora_local", "fe_fecha", "lon", "lat"
    )


def geofence_hits_job(spark: SparkSession, root: str) -> DataFrame:
    return geofence.expand_runs(_all_batch_stage(spark, root).hits)


def fence_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return _all_batch_stage(spark, root).states


def passage_events_job(spark: SparkSession, root: str) -> DataFrame:
    return geofence.passage_runs(_all_batch_stage(spark, root).visit_ends)


def debounce_events_job(spark: SparkSession, root: str) -> DataFrame:
    return _all_batch_stage(spark, root).events


def checkpoint_dwell_times_job(spark: SparkSession, root: str) -> DataFrame:
    return geofence.checkpoint_dwell_times(_all_batch_stage(spark, root).hits)


# --- trips -----------------------------------------------------------------------------


def segment_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return _all_batch_stage(spark, root).segments


def trim_after_terminal_job(spark: SparkSession, root: str) -> DataFrame:
    return _all_batch_stage(spark, root).trimmed


def first_passages_job(spark: SparkSession, root: str) -> DataFrame:
    return _all_batch_stage(spark, root).visits


def trip_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return _all_batch_stage(spark, root).candidates


def flag_invalid_trips_job(spark: SparkSession, root: str) -> DataFrame:
    s = _all_batch_stage(spark, root)
    return trips.flag_invalid_trips(s.candidates, s.limits, s.rules)


def flag_overlaps_job(spark: SparkSession, root: str) -> DataFrame:
    return _all_batch_stage(spark, root).flagged


def rejected_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return _all_batch_stage(spark, root).rejected


def build_trips_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store trips and passages of every valid batch in ``out``; returns the stored trips."""
    paths = _outputs(spark, out)
    refresh.store_trip_stage(_stored_stage(spark, root), paths)
    return sinks.read_batches(spark, paths.trips, TRIPS)


def build_passages_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the passages of every valid batch in ``out`` and return them."""
    paths = _outputs(spark, out)
    stage = _stored_stage(spark, root)
    rows = stage.passages.select(*PASSAGE_COLUMNS)
    sinks.write_passages(rows, paths.passages, stage.scope.select("dataset_name"))
    return sinks.read_batches(spark, paths.passages, rows.schema)


def read_trips_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the trips of every valid batch and read back those of each batch's month."""
    paths = _outputs(spark, out)
    stage = _stored_stage(spark, root)
    sinks.write_trips(stage.trips.select(*TRIP_COLUMNS), paths.trips, stage.scope.select("dataset_name"))
    return sinks.read_trips(spark, paths.trips, stage.scope)


# --- matching and indicators --------------------------------------------------------------


def _indicators(spark: SparkSession, root: str):
    return indicator_stage(_stored_stage(spark, root))


def match_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return _indicators(spark, root).pairs.select(*matching.PAIR_COLUMNS)


def nearest_trip_per_slot_job(spark: SparkSession, root: str) -> DataFrame:
    return matching.nearest_trip_per_slot(_indicators(spark, root).pairs).select(*matching.PAIR_COLUMNS)


def match_round_job(spark: SparkSession, root: str) -> DataFrame:
    return matching.match_round(_indicators(spark, root).pairs).select(*matching.PAIR_COLUMNS)


def match_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    return _indicators(spark, root).matches.select(*matching.PAIR_COLUMNS, "ronda")


def unmatched_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return _indicators(spark, root).extras


def _missed(stage: IndicatorStage) -> DataFrame:
    return matching.missed_slots(stage.slots, stage.matches).select(
        "dataset_name", "id_it_ca", "id_contrato", "fe_fecha", "id_pc", "id_servicio", "id_sentido",
        "hh_control", "adelanto", "atraso",
    )


def missed_departures_job(spark: SparkSession, root: str) -> DataFrame:
    return _missed(_indicators(spark, root))


def kpi_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    return _indicators(spark, root).ledger.select(*scoring.LEDGER_COLUMNS)


def build_indicators_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the indicators of every valid batch in ``out`` and return them."""
    return refresh.store_indicator_stage(_stored_stage(spark, root), _outputs(spark, out))


def vehicle_weighted_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return scoring.vehicle_weighted_scores(_indicators(spark, root).indicators)


def contract_month_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    """Indicators of each contract's month, scored once over all its uploads."""
    t = _tables(spark, root)
    pings, pools = batches.pool_uploads(t.gps_pings, small_table(_scope(t), reliable=True))
    pools = small_table(pools, reliable=True)
    # Stored, as pings are read twice: to number them and to count them per day.
    stage = trip_stage(t.with_gps(stored(pings)), scope=pools.drop("n_cargas"))
    months = pools.select("dataset_name", F.col("fe_ini").alias("mes"), "n_cargas")
    scored = indicator_stage(stage).indicators.join(months, "dataset_name")
    return scored.select("id_contrato", "mes", "n_cargas", *INDICATOR_COLUMNS[3:])


def missed_departure_evidence_job(spark: SparkSession, root: str) -> DataFrame:
    stage = _all_batch_stage(spark, root)
    scored = IndicatorStage(stage.tables, stage.stored, stage.all_batches, stage.rules)
    traces = evidence.departure_traces(stage.rejected, stage.stored, scored.matches)
    return evidence.missed_departure_evidence(_missed(scored), traces)


def rule_quirk_effects_job(spark: SparkSession, root: str) -> DataFrame:
    return rule_quirk_effects(_stored_stage(spark, root))


# --- tracks between checkpoints ----------------------------------------------------------------


def vehicle_kilometres_job(spark: SparkSession, root: str) -> DataFrame:
    return tracks.vehicle_kilometres(geofence.distinct_pings(read_gps(spark, root)), _stored_stage(spark, root).trips)


def skipped_checkpoint_evidence_job(spark: SparkSession, root: str) -> DataFrame:
    s = _stored_stage(spark, root)
    lines = small_table(tracks.route_lines(s.calendar, s.tables.checkpoints))
    return tracks.skipped_checkpoint_evidence(s.pings, s.passages, lines)


def route_deviation_report_job(spark: SparkSession, root: str) -> DataFrame:
    s = _stored_stage(spark, root)
    lines = small_table(tracks.route_lines(s.calendar, s.tables.checkpoints))
    return tracks.route_deviations(s.pings, s.trips, s.visits, lines)


# --- derived reports -------------------------------------------------------------------------


def monthly_compliance_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the monthly report of every batch in ``out`` and return it."""
    paths = _outputs(spark, out)
    stage = _stored_stage(spark, root)
    refresh.store_reports(stage, paths)
    return refresh.stored_reports(stage.tables, paths)


def report_backfill_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the monthly report of every uploaded batch; returns one outcome per batch."""
    return refresh.backfill_reports(_tables(spark, root), _outputs(spark, out))


def derive_reports_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Derive the registered reports for the batches that need them; returns their outcomes."""
    return reporting.derive_reports(_tables(spark, root), _outputs(spark, out))


def capped_compliance_job(spark: SparkSession, root: str) -> DataFrame:
    return scoring.capped_compliance(_indicators(spark, root).scored_ledger)


def peak_fleet_job(spark: SparkSession, root: str) -> DataFrame:
    s = _indicators(spark, root)
    return fleet.peak_fleet(s.scope, s.slots, s.trips, s.fleet)


def contract_month_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.contract_month_scorecard(_indicators(spark, root).indicators)


def daily_service_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_service_delivery(_indicators(spark, root).indicators)


def lowest_compliance_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.lowest_compliance_lines(reports.contract_month_scorecard(_indicators(spark, root).indicators))


def failure_reason_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.failure_reason_counts(_indicators(spark, root).indicators)


def punctuality_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.punctuality_by_hour(_indicators(spark, root).indicators)


def vehicle_month_summary_job(spark: SparkSession, root: str) -> DataFrame:
    s = _indicators(spark, root)
    return reports.vehicle_month_summary(s.trips, s.matches, s.extras, s.indicators)


def unrostered_vehicle_trips_job(spark: SparkSession, root: str) -> DataFrame:
    s = _indicators(spark, root)
    return reports.unrostered_vehicle_trips(s.matches, s.trips, s.fleet)


def checkpoint_miss_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.checkpoint_miss_rates(_stored_stage(spark, root).passages)


def observed_headways_job(spark: SparkSession, root: str) -> DataFrame:
    s = _indicators(spark, root)
    return reports.observed_headways(s.trips, s.matches)


def excess_waiting_time_job(spark: SparkSession, root: str) -> DataFrame:
    s = _indicators(spark, root)
    return reports.excess_waiting_time(s.slots, s.trips)


def trip_duration_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.trip_duration_quantiles(_stored_stage(spark, root).trips)


def trips_per_vehicle_day_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.trips_per_vehicle_day(_stored_stage(spark, root).trips)


def travel_time_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    s = _stored_stage(spark, root)
    return reports.travel_time_by_hour(s.trips, s.limits)


def segment_running_times_job(spark: SparkSession, root: str) -> DataFrame:
    s = _stored_stage(spark, root)
    return reports.segment_running_times(s.trips, s.visits)


def cumulative_service_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.cumulative_service(_indicators(spark, root).ledger)


# --- legacy rule set -------------------------------------------------------------------------


def _legacy_stage(spark: SparkSession, root: str):
    """The older rules have no contract checks: a contract with exceptions only takes part."""
    return trip_stage(_tables(spark, root), rules=LEGACY, validate=False)


def legacy_trips_job(spark: SparkSession, root: str) -> DataFrame:
    s = _legacy_stage(spark, root)
    return legacy.legacy_trips(s.candidates, s.limits).select(*TRIP_COLUMNS)


def _legacy_ledger(spark: SparkSession, root: str) -> DataFrame:
    s = _legacy_stage(spark, root)
    kept = materialize(legacy.legacy_trips(s.candidates, s.limits).select(*TRIP_COLUMNS))
    scored = IndicatorStage(s.tables, kept, s.all_batches, LEGACY)
    return legacy.legacy_ledger(scored.slots, kept, scored.fleet, scored.scope)


def legacy_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    return _legacy_ledger(spark, root)


def legacy_report_job(spark: SparkSession, root: str) -> DataFrame:
    return legacy.legacy_report(_legacy_ledger(spark, root))


def legacy_vs_production_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips that only one rule set keeps; both start from the same pings inside circles."""
    old = _legacy_stage(spark, root)
    old.__dict__["visit_ends"] = materialize(old.visit_ends)
    new = trip_stage(old.tables, scope=old.all_batches)
    shared = old.visit_ends.join(new.scope.select("dataset_name"), "dataset_name", "left_semi")
    new.__dict__["visit_ends"] = geofence.by_vehicle(shared)
    return reports.rule_set_diff(new.trips, legacy.legacy_trips(old.candidates, old.limits))


# --- run bookkeeping ---------------------------------------------------------------------------


def batch_status_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh.stage_status(_stored_stage(spark, root))


def pending_batches_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return history.pending_batches(t.batch_manifest, t.run_history)


def pending_stages_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return history.pending_stages(t.batch_manifest, t.run_history)


def upsert_history_job(spark: SparkSession, root: str) -> DataFrame:
    """History after recording this run's stage outcomes for the pending batches."""
    t = _tables(spark, root)
    names = history.pending_batches(t.batch_manifest, t.run_history).select("dataset_name")
    stage = trip_stage(t, scope=refresh.batch_scope_for(t, names))
    status = refresh.stage_status(stage)
    return history.upsert_history(t.run_history, refresh.manifest_outcomes(status, t.batch_manifest))


def _run_folder(spark: SparkSession) -> str:
    """A fresh folder for this run's stored outputs, under the session's shared checkpoint folder."""
    return f"{checkpoint_folder(spark)}/busaudit-runs/{uuid.uuid4().hex}"


def _outputs(spark: SparkSession, out: str | None) -> refresh.OutputPaths:
    return refresh.OutputPaths(out or _run_folder(spark))


def refresh_batches_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Process new, changed and failed batches; returns the run history afterwards."""
    return refresh.refresh(_tables(spark, root), _outputs(spark, out))


def retry_indicators_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score again the batches whose indicator stage failed; returns their indicators."""
    return refresh.retry_indicators(_tables(spark, root), _outputs(spark, out))


def rerun_batch_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recompute the batch with the most pings; returns its trips."""
    t = _tables(spark, root)
    return refresh.rerun_batch(t, refresh.largest_batch(t), _outputs(spark, out))


def replace_batch_outputs_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store trips of every batch, then replace the pending batches' rows; returns the stored table."""
    t = _tables(spark, root)
    paths = _outputs(spark, out)
    sinks.write_trips(trip_stage(t).trips.select(*TRIP_COLUMNS), paths.trips)
    pending = history.pending_batches(t.batch_manifest, t.run_history)
    refresh.rerun_batch(t, pending, paths)
    return sinks.read_batches(spark, paths.trips, TRIPS)


# --- streaming -----------------------------------------------------------------------------------


def _stream_folders(spark: SparkSession) -> tuple[str, str]:
    run = _run_folder(spark)
    return f"{run}/out", f"{run}/checkpoint"


def stream_geofence_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Hits emitted by the streaming geofence job after it has consumed every ping."""
    out, checkpoint = _stream_folders(spark)
    query = stream.start_geofence_hits(store.read_ping_stream(spark, root), _tables(spark, root), out, checkpoint, once=True)
    query.awaitTermination()
    return stream.current_hits(spark, out)


def stream_feed_health_job(spark: SparkSession, root: str) -> DataFrame:
    out, checkpoint = _stream_folders(spark)
    query = stream.start_feed_health(store.read_ping_stream(spark, root), out, checkpoint, once=True)
    query.awaitTermination()
    return stream.current_health(spark, out)


def stream_trip_detection_job(spark: SparkSession, root: str) -> DataFrame:
    out, checkpoint = _stream_folders(spark)
    query = trip_stream.start_trip_maintenance(store.read_ping_stream(spark, root), _tables(spark, root), out, checkpoint, once=True)
    query.awaitTermination()
    return trip_stream.current_trips(spark, out)


def stream_trip_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    """How each late delivery revised the trips known before it."""
    out, checkpoint = _stream_folders(spark)
    deliveries = store.read_deliveries(spark, root)
    trip_stream.start_trip_maintenance(deliveries, _tables(spark, root), out, checkpoint, once=True).awaitTermination()
    return trip_stream.current_revisions(spark, out)
