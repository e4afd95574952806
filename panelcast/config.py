"""Defaults shared by the jobs.

Every value here is a parameter of the functions that use it; these are the
defaults for the regional dwelling-approvals panel.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Column names of the quarterly target panel.
ENTITY = "lga_code"
NAME = "lga_name"
PERIOD = "quarter"
TARGET = "dwellings_approved"

# Start of the national housing target, treated as a structural break.
POLICY_BREAK = dt.date(2022, 7, 1)

# Backtest split: training rows up to and including TRAIN_END, hold-out rows
# after it up to and including EVAL_END.
TRAIN_END = dt.date(2022, 4, 1)
EVAL_END = dt.date(2023, 4, 1)

# Seasonal-mean history length in years and the season length in periods.
SEASONAL_MEAN_YEARS = 3
SEASON_LENGTH = 4
FORECAST_HORIZON = 4

# The eight model inputs, in the order the sequence model expects them.
MODEL_FEATURES = (
    "approvals_lag1",
    "population_growth_yoy",
    "construction_cost_yoy",
    "season_q1",
    "season_q2",
    "season_q3",
    "season_q4",
    "post_accord_2022",
)

# Hit-rate tolerance and the floor of the MAPE denominator (machine epsilon).
HIT_TOLERANCE = 0.15
HIT_EPS = 1e-8
MAPE_EPS = 2.0 ** -52

# Approvals-volume tiers, by lower edge; the last tier is unbounded.
TIER_EDGES = (0.0, 50.0, 200.0, 500.0, 2000.0)

# Drift monitoring defaults.
BASELINE_MAE = 100.0
RESIDUAL_DRIFT_RATIO = 1.5
FEATURE_DRIFT_Z = 2.5
WINDOW_DAYS = 90
DRIFT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
CURRENT_COST_GROWTH = 0.08

# Straight-line national approvals target per period from the break on.
TARGET_PER_PERIOD = 60000.0

# Seed used for the entity split and for training.
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8


@dataclass(frozen=True)
class PanelSpec:
    """Names the columns of a panel so operators work on any panel."""

    entity: str = ENTITY
    period: str = PERIOD
    target: str = TARGET
    name: str = NAME
    season_length: int = SEASON_LENGTH


DEFAULT_SPEC = PanelSpec()
