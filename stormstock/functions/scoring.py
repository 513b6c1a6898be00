"""Risk scoring: up to 60 points for supply shortfall and up to 40 for weather severity.

The expressions reference facility columns by name. All arithmetic uses doubles and must stay in the
order written, because floating-point rounding differences can change a status or risk band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    floor,
    greatest,
    lit,
    shiftright,
    try_divide,
    when,
)

# The alert service's severity labels. A label's index is its rank; unrecognized labels rank 0.
SEVERITY_LABELS = ("Unknown", "Minor", "Moderate", "Severe", "Extreme")
RANKS = range(len(SEVERITY_LABELS))
SEVERE_RANK = SEVERITY_LABELS.index("Severe")
EXTREME_RANK = SEVERITY_LABELS.index("Extreme")

# Score weights, risk band thresholds, and the WATCH margin in days above safety stock.
MAX_SCORE = 100
SUPPLY_WEIGHT = 60
MEDIUM_THRESHOLD = 30
HIGH_THRESHOLD = 60
WATCH_DAYS = 2


def severity_rank(label: Column) -> Column:
    """Return the rank (0 to 4) of a severity label. Matching is case-sensitive."""
    return array_position(lit(list(SEVERITY_LABELS[1:])), label).cast("int")


def round_half_up(value: Column, places: int) -> Column:
    """Round a non-negative double by scaling it, rounding half up and scaling it back.

    Spark's ``round`` uses a double's decimal representation, so it returns 1.01 for 201/200 even
    though that double is below 1.005. Integer arithmetic on half-units is exact without decimals.
    """
    scale = 10**places
    return shiftright(floor(value * (2 * scale)) + 1, 1) / scale


def exact_days_of_supply() -> Column:
    """Return on-hand stock divided by daily demand, unrounded."""
    return try_divide("on_hand_units", "daily_demand_units")


def hours_of_supply() -> Column:
    """Return the hours of supply on hand, unrounded."""
    return try_divide(col("on_hand_units") * 24.0, "daily_demand_units")


def days_of_supply() -> Column:
    """Return days of supply rounded to two decimals. Status and score use this rounded value."""
    return round_half_up(exact_days_of_supply(), 2)


def supply_status(days: Column) -> Column:
    """CRITICAL below the safety stock, WATCH within two days above it, else STABLE."""
    target_days = col("safety_stock_days")
    return (
        when(days < target_days, "CRITICAL")
        .when(days < target_days + WATCH_DAYS, "WATCH")
        .otherwise("STABLE")
    )


def is_critical() -> Column:
    """Check whether the facility's days of supply are below its safety stock."""
    return supply_status(days_of_supply()) == "CRITICAL"


def shortfall_points(
    days: Column, supply_weight: Column | int = SUPPLY_WEIGHT
) -> Column:
    """Return the safety stock shortfall ratio times the weight, or 0 without a safety stock."""
    target_days = col("safety_stock_days")
    return when(
        days < target_days, try_divide(target_days - days, target_days) * supply_weight
    ).otherwise(0.0)


def weather_points(rank: Column, supply_weight: Column | int = SUPPLY_WEIGHT) -> Column:
    """Scale the points not allocated to supply by severity rank: ten per rank by default."""
    return rank / EXTREME_RANK * (MAX_SCORE - supply_weight)


def raw_score(
    days: Column, rank: Column, supply_weight: Column | int = SUPPLY_WEIGHT
) -> Column:
    """Return the unrounded risk score, from 0 to 100."""
    return shortfall_points(days, supply_weight) + weather_points(rank, supply_weight)


def published_score(score: Column) -> Column:
    """Round the raw score to one decimal place for reporting."""
    return round_half_up(score, 1)


def risk_band(score: Column) -> Column:
    """Return the risk band of the unrounded score: 29.97 is reported as 30.0 but is still LOW."""
    return (
        when(score >= HIGH_THRESHOLD, "HIGH")
        .when(score >= MEDIUM_THRESHOLD, "MEDIUM")
        .otherwise("LOW")
    )


def needed_units() -> Column:
    """Return the units needed to replenish the facility to its safety stock."""
    target_units = ceil(col("safety_stock_days") * col("daily_demand_units"))
    return greatest(target_units - col("on_hand_units"), lit(0))


def spare_units() -> Column:
    """Return the surplus units the facility can transfer without dropping to WATCH status."""
    reserved_units = ceil(
        (col("safety_stock_days") + WATCH_DAYS) * col("daily_demand_units")
    )
    return greatest(col("on_hand_units") - reserved_units, lit(0))


def band_level(band: Column) -> Column:
    """Return the band's ordinal, from 1 (LOW) to 3 (HIGH), or null for a null band."""
    return array_position(lit(["LOW", "MEDIUM", "HIGH"]), band)
