"""Time-based train/test split for all models: the week before the latest run is held out."""

from __future__ import annotations

from pyspark.sql import Column

from stormstock.functions.times import add_hours
from stormstock.operators.runs import RunCalendar

HOLDOUT_DAYS = 7


def training_cutoff(runs: RunCalendar) -> Column:
    """Return the latest timestamp that training data may include."""
    return add_hours(runs.time_at(len(runs) - 1), -24 * HOLDOUT_DAYS)
