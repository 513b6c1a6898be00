"""Forecast daily demand by scaling planned demand with fitted multiplicative effects.

There are three effects: weekday, resource type by county weather severity, and facility. Each is
the smoothed mean of the log residuals left by the preceding effects. Fitting therefore takes only
a few aggregations and scales to one parameter per facility.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log, weekday, zeroifnull

from stormstock.models.holdout import training_cutoff
from stormstock.operators.consumption import join_counts_with_weather
from stormstock.operators.stock import History
from stormstock.scale.staging import broadcast_if_small, checkpoint
from stormstock.schemas import column_names
from stormstock.sources.store import Store, Table

FORECASTS = Table(
    "forecasts",
    "count_id bigint, facility_id string, counted_at timestamp, actual_units int, "
    "planned_units int, predicted_units double",
)

# Effect tables in fitting order, each mapped to a pseudocount that shrinks factors with few
# observations towards 1 (demand as planned).
_EFFECT_TABLES = {
    Table("weekday_effects", "weekday int, effect double"): 10,
    Table(
        "weather_effects",
        "resource_type string, highest_severity_rank int, effect double",
    ): 20,
    Table("facility_effects", "facility_id string, effect double"): 0.3,
}


def _get_join_keys(effect_table: Table) -> list[str]:
    return column_names(effect_table.schema)[:-1]


def _with_baseline_factor(df: DataFrame) -> DataFrame:
    return df.withColumns({"weekday": weekday("counted_at"), "log_factor": lit(0.0)})


def _apply_effects(
    df: DataFrame, effects: DataFrame, join_keys: list[str]
) -> DataFrame:
    log_factor = col("log_factor") + zeroifnull("effect")
    return (
        df.join(effects, join_keys, "left")
        .withColumn("log_factor", log_factor)
        .drop("effect")
    )


def train(observations: DataFrame, store: Store) -> None:
    """Fit the effects to the output of ``join_counts_with_weather`` and store them."""
    df = _with_baseline_factor(observations)
    writes = []
    residual = log("demand_ratio") - col("log_factor")
    for table, pseudocount in _EFFECT_TABLES.items():
        effect = F.sum(residual) / (count("*") + pseudocount)
        effects = broadcast_if_small(
            df.groupBy(_get_join_keys(table)).agg(effect.alias("effect"))
        )
        df = _apply_effects(df, effects, _get_join_keys(table))
        writes.append(table.replace(effects))
    store.commit(*writes)


def with_forecast(df: DataFrame, store: Store) -> DataFrame:
    """Add ``predicted_units`` using the stored effects. Unseen keys default to a factor of 1."""
    adjusted = _with_baseline_factor(df)
    for table in _EFFECT_TABLES:
        adjusted = _apply_effects(adjusted, store.read(table), _get_join_keys(table))
    predicted = col("planned_units") * exp("log_factor")
    return adjusted.select(*df.columns, predicted.alias("predicted_units"))


def train_and_evaluate(history: History, folder: str) -> Store:
    """Train up to the cutoff, forecast the holdout set, and store error metrics as ``quality``."""
    store = Store(history.counts.sparkSession, folder)
    observations = checkpoint(
        join_counts_with_weather(history).select(
            "count_id",
            "facility_id",
            "counted_at",
            "resource_type",
            "highest_severity_rank",
            "demand_ratio",
            "planned_units",
            col("daily_demand_units").alias("actual_units"),
        )
    )
    is_train = col("counted_at") <= training_cutoff(history.runs)
    train(observations.filter(is_train), store)
    store.commit(
        FORECASTS.replace(with_forecast(observations.filter(~is_train), store))
    )

    def mean_relative_error(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col) / col("actual_units") - 1))

    metrics = store.read(FORECASTS).agg(
        count("*").alias("counts"),
        mean_relative_error("predicted_units").alias("relative_error"),
        mean_relative_error("planned_units").alias("relative_error_of_plan"),
    )
    store.commit(quality=metrics.first().asDict())
    return store
