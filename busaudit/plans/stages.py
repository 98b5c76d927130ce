"""The two processing stages as lazily built DataFrame chains.

``trip_stage`` turns GPS batches and the operating plan into trips and
passages; ``indicator_stage`` matches trips to the timetable and scores
them. Each returns a small record of named intermediate frames, so a report
can pick any step without recomputing or re-declaring the chain; nothing is
executed until a frame is written or collected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busaudit.functions.windows import materialize, small_table, stored
from busaudit.operators import batches, calendars, geofence, matching, scoring
from busaudit.rules import PRODUCTION, Rules
from busaudit.schemas import TRIP_COLUMNS
from busaudit.sources.tables import Tables, project_gps


@dataclass
class TripStage:
    """Stage one for every valid batch of ``tables`` at once."""

    tables: Tables
    rules: Rules = PRODUCTION
    scope_override: DataFrame | None = None
    # Keep only batches that pass the contract checks (the stored stage).
    # Step-by-step views of events also cover batches that would fail them.
    validate: bool = True

    @cached_property
    def all_batches(self) -> DataFrame:
        """One row per batch; computed once from the pings and checkpointed."""
        if self.scope_override is not None:
            return small_table(self.scope_override, reliable=True)
        return small_table(batches.batch_scope(self.tables.gps_pings, self.tables.batch_manifest), reliable=True)

    @cached_property
    def scope(self) -> DataFrame:
        """Batches whose contract has plans, checkpoints and a positive radius."""
        t = self.tables
        if not self.validate:
            return self.all_batches.where(F.col("id_contrato").isNotNull() & F.col("fe_ini").isNotNull())
        # One row per batch at most: a filter of ``all_batches``.
        return small_table(batches.valid_batches(self.all_batches, t.base_plans, t.checkpoints), within=self.all_batches)

    @cached_property
    def calendar(self) -> DataFrame:
        return small_table(calendars.plan_calendar(self.tables, self.scope))

    @cached_property
    def terminals(self) -> DataFrame:
        return small_table(calendars.terminals_of(self.ordinals), within=self.ordinals)

    @cached_property
    def ordinals(self) -> DataFrame:
        return small_table(calendars.route_ordinals(self.calendar, self.tables.checkpoints))

    @cached_property
    def limits(self) -> DataFrame:
        return small_table(calendars.route_time_limits(self.calendar, self.tables.timetables, self.rules.limits_by_plan))

    @cached_property
    def pings(self) -> DataFrame:
        gps = project_gps(self.tables.gps_pings).join(
            self.scope.select("dataset_name"), "dataset_name", "left_semi"
        )
        return geofence.ping_runs(gps)

    @cached_property
    def hits(self) -> DataFrame:
        """In-circle runs of identical pings (``n_copias`` pings each)."""
        hits = geofence.geofence_hits(self.pings, self.calendar, self.tables.checkpoints)
        return geofence.by_vehicle(hits)

    @cached_property
    def visit_ends(self) -> DataFrame:
        """The hits that can give an event, and those next to them across midnight."""
        hits = geofence.geofence_hits(self.pings, self.calendar, self.tables.checkpoints, ends=True)
        return geofence.by_vehicle(hits)

    @cached_property
    def states(self) -> DataFrame:
        """Visit state of every in-circle ping, one row per ping."""
        return geofence.fence_transitions(self.hits, self.rules)

    @cached_property
    def events(self) -> DataFrame:
        return geofence.debounce_events(geofence.passage_runs(self.visit_ends, self.rules))

    @cached_property
    def segments(self) -> DataFrame:
        # The older rules read the events twice, to find the first vehicle of each batch.
        events = self.events if self.rules.first_event_per_vehicle else materialize(self.events)
        return trips.segment_trips(events, self.rules)

    @cached_property
    def trimmed(self) -> DataFrame:
        if not self.rules.trim_after_terminal:
            return self.segments
        return trips.trim_after_terminal(self.segments, self.terminals)

    @cached_property
    def visits(self) -> DataFrame:
        """First passages, checkpointed: both the trips and the passage table read them."""
        return materialize(trips.first_passages(self.trimmed))

    @cached_property
    def candidates(self) -> DataFrame:
        return trips.trip_candidates(self.visits, self.terminals, self.scope)

    @cached_property
    def flagged(self) -> DataFrame:
        invalid = trips.flag_invalid_trips(self.candidates, self.limits, self.rules)
        return trips.flag_overlaps(invalid)

    @cached_property
    def trips(self) -> DataFrame:
        """Stored trips: one row per kept trip."""
        return materialize(trips.resolve_trips(self.flagged).select(*TRIP_COLUMNS))

    @cached_property
    def stored(self) -> DataFrame:
        """Trips without those of batches that fail the contract checks, which are never stored."""
        if self.validate:
            return self.trips
        valid = batches.valid_batches(self.all_batches, self.tables.base_plans, self.tables.checkpoints)
        return self.trips.join(valid.select("dataset_name"), "dataset_name", "left_semi")

    @cached_property
    def passages(self) -> DataFrame:
        return trips.passage_matrix(self.trips, self.ordinals, self.visits)

    @cached_property
    def rejected(self) -> DataFrame:
        orphan = self.candidates.select("dataset_name", "id_vehiculo", "id_expedicion", F.col("basura").alias("_orphan"))
        flagged = self.flagged.join(orphan, ["dataset_name", "id_vehiculo", "id_expedicion"])
        lost = trips.rejection_reason(flagged, self.limits, self.stored, self.rules)
        return lost.select(*TRIP_COLUMNS, "basura", "motivo")

    @cached_property
    def trip_counts(self) -> DataFrame:
        return self.trips.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("n_trips"))


@dataclass
class IndicatorStage:
    """Stage two: timetable matching and scoring of stored trips, per batch.

    Departures come from every batch in ``scope``, so those of a batch in which
    no trip was found are missed departures. Only the scored indicators are
    limited to batches whose trip stage gave trips.
    """

    tables: Tables
    trips: DataFrame
    scope: DataFrame
    rules: Rules = PRODUCTION

    @cached_property
    def calendar(self) -> DataFrame:
        return calendars.plan_calendar(self.tables, self.scope)

    @cached_property
    def slots(self) -> DataFrame:
        """Dated departures, stored once: matching, day profile and ledger all read them."""
        return stored(calendars.timetable_calendar(self.calendar, self.tables.timetables))

    @cached_property
    def fleet(self) -> DataFrame:
        return calendars.fleet_calendar(self.calendar, self.tables.rosters, self.rules.distinct_roster)

    @cached_property
    def profile(self) -> DataFrame:
        return calendars.service_day_profile(self.slots)

    @cached_property
    def pairs(self) -> DataFrame:
        return matching.match_candidates(self.slots, self.trips, self.rules)

    @cached_property
    def matches(self) -> DataFrame:
        return materialize(matching.match_schedule(self.pairs, self.rules))

    @cached_property
    def extras(self) -> DataFrame:
        return matching.unmatched_trips(self.trips, self.matches, self.profile, self.rules)

    @cached_property
    def ledger(self) -> DataFrame:
        return scoring.kpi_ledger(
            self.slots, self.matches, self.extras, self.trips, self.fleet, self.scope, self.rules
        )

    @cached_property
    def scored_ledger(self) -> DataFrame:
        """The ledger of batches with trips; only they are scored."""
        with_trips = self.trips.select("dataset_name").distinct()
        return self.ledger.join(with_trips, "dataset_name", "left_semi")

    @cached_property
    def indicators(self) -> DataFrame:
        return scoring.score_indicators(self.scored_ledger)


def trip_stage(
    tables: Tables, rules: Rules = PRODUCTION, scope: DataFrame | None = None, validate: bool = True
) -> TripStage:
    return TripStage(tables, rules, scope, validate)


def indicator_stage(stage: TripStage) -> IndicatorStage:
    return IndicatorStage(stage.tables, stage.trips, stage.all_batches, stage.rules)


# --- corrected rules -----------------------------------------------------------------

#: Steps of stage one in order, up to the stored trips.
TRIP_STEPS = (
    "all_batches", "scope", "calendar", "ordinals", "terminals", "pings", "visit_ends", "events", "segments", "trimmed",
    "visits", "candidates", "limits", "flagged", "trips",
)
#: The first of these steps that each correction changes; None if it leaves trips alone.
CORRECTIONS = {
    "lone_ping_exits": "events",
    "flag_first_orphan": "segments",
    "limits_by_plan": "limits",
    "distinct_roster": None,
}


def corrected(stage: TripStage, correction: str) -> TripStage:
    """The stage with one rule corrected; it takes over all steps before the change."""
    other = replace(stage, rules=replace(stage.rules, **{correction: True}))
    change = CORRECTIONS[correction]
    for step in TRIP_STEPS[: TRIP_STEPS.index(change) if change else None]:
        other.__dict__[step] = getattr(stage, step)
    return other


def _outcome(stage: TripStage, plan: IndicatorStage) -> DataFrame:
    """Trips, indicator rows and rows that pass the month score, per batch.

    No correction changes the departures and their day profile; both come from ``plan``.
    """
    scored = indicator_stage(stage)
    scored.__dict__.update(slots=plan.slots, profile=plan.profile)
    passed = F.count_if(F.col("kpi_cumplimiento_mes") == 1)
    rows = scored.indicators.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("indicadores"), passed.alias("cumplen_mes"))
    return stage.trip_counts.withColumnRenamed("n_trips", "viajes").join(rows, "dataset_name", "full")


def rule_quirk_effects(stage: TripStage) -> DataFrame:
    """What correcting each known quirk alone changes in every batch.

    The pings are read and joined to the circles once. Each correction then repeats
    only the steps from its own rule on.
    """
    stage.__dict__["visit_ends"] = materialize(stage.visit_ends)
    plan = indicator_stage(stage)
    plan.__dict__["profile"] = materialize(plan.profile)
    counts = ["viajes", "indicadores", "cumplen_mes"]
    production = materialize(_outcome(stage, plan))
    rows = None
    for correction in CORRECTIONS:
        other = _outcome(corrected(stage, correction), plan).withColumnsRenamed({c: f"{c}_corregido" for c in counts})
        both = (
            stage.all_batches.select("dataset_name", F.lit(correction).alias("regla"))
            .join(production, "dataset_name", "left")
            .join(other, "dataset_name", "left")
        )
        rows = both if rows is None else rows.unionByName(both)
    shown = [name for c in counts for name in (c, f"{c}_corregido")]
    return rows.select("dataset_name", "regla", *[F.coalesce(c, F.lit(0)).alias(c) for c in shown])
