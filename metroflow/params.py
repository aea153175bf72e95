"""Model parameters and their defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    """Defaults of the assignment model; costs in minutes, clock values in seconds."""

    transfer_walk_s: int = 300  # clock time a transfer takes
    dwell_s: int = 45  # clock time added after every edge
    transfer_penalty_s: int = 1440  # route cost of a transfer (24 minutes)
    untimed_run_s: int = 60  # run time of a section with no timetable runs
    k: int = 3  # routes searched per station pair
    bucket_minutes: int = 15
    prune_factor: float = 1.5
    prune_slack_s: int = 1800
    prune_extra_transfers: int = 2
    crowd_alpha: float = 1.7
    crowd_beta: float = 4.0
    theta: float = 3.0
    simple_theta: float = 3.5
    dwell_cost_min: float = 0.75  # cost of one edge's dwell when dwell costing is on
    station_capacity: float = 1000.0
    rounds: int = 3
    watermark_minutes: int = 360
    window_minutes: int = 60
    slide_minutes: int = 15


DEFAULT = Params()
