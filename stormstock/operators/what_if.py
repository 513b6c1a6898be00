"""What-if analysis of risk scores: projections, weight sensitivity and input uncertainty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from stormstock.functions import scoring
from stormstock.functions.times import hours_between, add_hours
from stormstock.operators import risk, weather
from stormstock.scale.staging import broadcast_if_small


def compute_weight_sensitivity(
    scores: DataFrame, supply_weights: Sequence[int] = (30, 40, 50, 60, 70, 80)
) -> DataFrame:
    """Count facilities by baseline and resulting risk band for each supply weight."""
    trial_score = scoring.raw_score(
        col("days_of_supply"), col("highest_severity_rank"), col("supply_weight")
    )
    return (
        scores.withColumn("supply_weight", explode(lit(list(supply_weights))))
        .withColumn("trial_score", trial_score)
        .groupBy(
            "supply_weight",
            col("risk_band").alias("base_band"),
            scoring.risk_band(col("trial_score")).alias("trial_band"),
        )
        .agg(
            count("*").alias("facility_count"),
            avg("trial_score").alias("mean_trial_score"),
        )
    )


def project_risk(
    facilities: DataFrame,
    run_alerts: DataFrame,
    horizons: Sequence[int] = (0, 12, 24, 48, 72),
) -> DataFrame:
    """Project each facility's risk at each horizon (hours after a run), assuming no deliveries.

    ``run_alerts`` must contain all alert rows for that run, including those not yet effective.
    """
    hours = col("hours_ahead")
    exploded_horizons = explode(lit(list(horizons)))
    active_df = run_alerts.withColumn("hours_ahead", exploded_horizons).filter(
        weather.is_active_at(add_hours("retrieved_at", hours))
    )
    projected_weather = active_df.groupBy("hours_ahead", "county_fips").agg(
        weather.alert_count(), F.max("severity_rank").alias("highest_severity_rank")
    )
    consumed_units = floor(col("daily_demand_units").cast("long") * hours / 24)
    projected_stock = facilities.withColumn(
        "hours_ahead", exploded_horizons
    ).withColumn(
        "on_hand_units",
        greatest(col("on_hand_units") - consumed_units, lit(0)).cast("int"),
    )
    return risk.with_score(
        risk.with_weather(projected_stock, projected_weather, ["hours_ahead"])
    ).select(
        "facility_id",
        "hours_ahead",
        col("on_hand_units").alias("projected_units"),
        "days_of_supply",
        "active_alert_count",
        "highest_severity_rank",
        "supply_status",
        "risk_score",
        "risk_band",
    )


def find_stockouts_before_alert_expiry(
    facilities: DataFrame, active_df: DataFrame
) -> DataFrame:
    """Find facilities that stock out before their county's last active alert in a run expires.

    If an alert has no expiry, no stock is guaranteed to last, so all facilities there are included.
    """
    all_clear_at = when(bool_and(col("expires_at").isNotNull()), F.max("expires_at"))
    alerted_counties = active_df.groupBy("county_fips").agg(
        all_clear_at.alias("all_clear_at"),
        hours_between(F.max("retrieved_at"), all_clear_at).alias("hours_to_clear"),
    )
    hours_of_supply = scoring.hours_of_supply()
    return (
        facilities.join(broadcast_if_small(alerted_counties), "county_fips")
        .withColumn("hours_of_supply", hours_of_supply)
        .filter(
            col("all_clear_at").isNull() | (hours_of_supply < col("hours_to_clear"))
        )
        .select(
            "facility_id",
            "county_fips",
            "all_clear_at",
            "hours_to_clear",
            "hours_of_supply",
        )
    )


def _uniform_ratio_cdf(
    limit: Column, stock_error: float, demand_error: float
) -> Column:
    """Return P(U / V <= limit) for independent U and V, each uniform on [1 - error, 1 + error].

    This equals the mean of U's CDF over the range of ``limit * V``.
    """
    low, high = 1 - stock_error, 1 + stock_error

    def integrate_cdf(x: Column) -> Column:
        in_range_integral = (x - low) ** 2 / (2 * (high - low))
        return when(x <= low, 0.0).when(x >= high, x - 1).otherwise(in_range_integral)

    x_min = limit * (1 - demand_error)
    x_max = limit * (1 + demand_error)
    mean = try_divide(integrate_cdf(x_max) - integrate_cdf(x_min), x_max - x_min)
    return (
        when(x_max <= low, 0.0).when((x_min >= high) | (mean > 1), 1.0).otherwise(mean)
    )


def compute_band_probabilities(
    scores: DataFrame, stock_error: float = 0.1, demand_error: float = 0.25
) -> DataFrame:
    """Compute each risk band's probability given uniform relative errors in stock and demand.

    The score is non-increasing in days of supply, so each score threshold maps to an upper bound
    on days of supply. That probability has a closed form, so results are exact with no sampling.
    """
    target_days = col("safety_stock_days")
    supply_days = scoring.exact_days_of_supply()

    def compute_max_supply_factor(score: int) -> Column:
        """Return the largest days-of-supply multiplier that reaches ``score``, or 0 if none does."""
        required_points = score - scoring.weather_points(col("highest_severity_rank"))
        max_days = target_days * (1 - required_points / scoring.SUPPLY_WEIGHT)
        always_reached = (required_points <= 0) | (
            (target_days > 0) & (supply_days == 0)
        )
        return when(always_reached, float("inf")).otherwise(
            zeroifnull(try_divide(max_days, supply_days))
        )

    thresholds = {
        "medium_or_more": scoring.MEDIUM_THRESHOLD,
        "high": scoring.HIGH_THRESHOLD,
    }
    return (
        scores.withColumns(
            {
                name: compute_max_supply_factor(score)
                for name, score in thresholds.items()
            }
        )
        .withColumns(
            {
                name: _uniform_ratio_cdf(col(name), stock_error, demand_error)
                for name in thresholds
            }
        )
        .select(
            "facility_id",
            "risk_band",
            (1 - col("medium_or_more")).alias("p_low"),
            (col("medium_or_more") - col("high")).alias("p_medium"),
            col("high").alias("p_high"),
        )
    )
