"""Rule parameters of trip reconstruction and scoring.

The defaults reproduce the production rules, whose scores feed contract
payments. Each switch turns one known quirk off for users who want the
corrected behaviour; ``LEGACY`` is the older one-pass rule set.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Rules:
    # Trips below this checkpoint coverage are invalid.
    min_coverage: float = 0.60
    # A trip is invalid when it lasts longer than this many times the route limit.
    duration_slack: float = 1.5
    # Only trips reaching this coverage can be scored as extra trips.
    min_extra_coverage: float = 0.65
    # Matching window, in multiples of the early / late tolerance.
    match_factor: float = 3.0
    # Number of mutual-nearest matching rounds.
    match_rounds: int = 4
    # Duration check keeps only the time-of-day part of the duration (seconds
    # modulo one day), as the production rule does. False uses the full length.
    duration_modulo_day: bool = True
    # Drop the lower checkpoints a trip records after reaching its terminal.
    trim_after_terminal: bool = True
    # The first event of each vehicle never counts as an orphan start.
    first_event_per_vehicle: bool = True
    # Extra trips compare the roster date with their start timestamp, so only a
    # start at midnight is authorised. False compares with the start date.
    extra_roster_by_timestamp: bool = True
    # Extra trips get punctuality 0; True gives them null punctuality.
    extra_ith_null: bool = False
    # A vehicle's only ping in a circle counts as entering, so it never leaves the
    # origin. True counts it as a visit that enters and leaves.
    lone_ping_exits: bool = False
    # Events before a vehicle's first trip start form a trip that is no orphan. True
    # flags it as one.
    flag_first_orphan: bool = False
    # A route's time limit is the largest of all the contract's timetables. True
    # looks only at those in force together with the route's checkpoint set.
    limits_by_plan: bool = False
    # A vehicle listed several times on a roster repeats its indicator rows. True
    # counts each authorised vehicle once.
    distinct_roster: bool = False


PRODUCTION = Rules()

LEGACY = replace(
    PRODUCTION,
    min_coverage=0.65,
    trim_after_terminal=False,
    first_event_per_vehicle=False,
    extra_roster_by_timestamp=False,
    extra_ith_null=True,
)
