"""Predict from a stock count whether the facility will have a stockout within three days."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    log1p,
    unix_micros,
    when,
)

from stormstock.functions.scoring import exact_days_of_supply
from stormstock.functions.times import add_hours
from stormstock.models.holdout import training_cutoff
from stormstock.operators.backtest import HORIZON_HOURS
from stormstock.operators.consumption import join_counts_with_weather
from stormstock.operators.stock import QUANTITY_COLUMNS, History
from stormstock.scale.ordered import OrderedGroups, has_skewed_group, min_before
from stormstock.scale.staging import checkpoint
from stormstock.sources.store import Store, Table

PREDICTIONS = Table(
    "predictions",
    "count_id bigint, facility_id string, counted_at timestamp, ran_out boolean, "
    "probability double",
)

_FEATURE_COLUMNS = [
    *QUANTITY_COLUMNS,
    "safety_stock_days",
    "demand_ratio",
    "highest_severity_rank",
]


def with_features(observations: DataFrame) -> DataFrame:
    """Add ``features`` to ``join_counts_with_weather`` rows, using only data known at count time."""
    days_of_supply = exact_days_of_supply()
    features = array(
        log1p(days_of_supply),
        least(days_of_supply, lit(HORIZON_HOURS / 24)),
        log1p("safety_stock_days"),
        log("demand_ratio"),
        "highest_severity_rank",
    )
    return observations.withColumn("features", array_to_vector(features))


def examples(history: History) -> DataFrame:
    """Return in-stock counts that have a later count within the horizon, labeled by stockout."""
    counted_at = col("counted_at")
    age = (-unix_micros(counted_at)).alias("age")
    counts = join_counts_with_weather(history).select(
        "count_id", "facility_id", counted_at, *_FEATURE_COLUMNS, age
    )
    skewed = has_skewed_group(history.counts, ["facility_id"])
    latest_first = OrderedGroups.of(
        counts, ["facility_id"], ["age"], skewed
    ).with_aggregates(
        next_count_at=min_before(counted_at),
        next_empty_at=min_before(when(col("on_hand_units") == 0, counted_at)),
    )
    horizon_end = add_hours(counted_at, HORIZON_HOURS)
    has_stockout = (col("next_empty_at") <= horizon_end).eqNullSafe(True)
    return (
        with_features(latest_first.rows)
        .filter((col("on_hand_units") > 0) & (col("next_count_at") <= horizon_end))
        .select(
            "count_id",
            "facility_id",
            counted_at,
            "features",
            has_stockout.alias("ran_out"),
        )
    )


def train(train_df: DataFrame, store: Store) -> None:
    """Fit a logistic regression and commit it to the store with the training stockout rate.

    If the training set is empty or has only one class, no model is fitted and the base rate is
    used as the prediction.
    """
    labeled_df = train_df.withColumn("label", col("ran_out").cast("double"))
    base_rate = labeled_df.agg(avg("label")).first()[0] or 0.0
    model_dir = None
    if 0 < base_rate < 1:
        model_dir = f"model/{uuid.uuid4().hex}"
        model = LogisticRegression(maxIter=25, regParam=1e-4, tol=1e-4).fit(labeled_df)
        model.save(f"{store.path}/{model_dir}")
    store.commit(model_folder=model_dir, training_rate=base_rate)


def with_probability(df: DataFrame, store: Store) -> DataFrame:
    """Add the stockout ``probability`` by scoring ``features`` with the stored model."""
    model_dir = store.notes["model_folder"]
    if model_dir is None:
        return df.withColumn("probability", lit(store.notes["training_rate"]))
    scored_df = LogisticRegressionModel.load(f"{store.path}/{model_dir}").transform(df)
    stockout_probability = vector_to_array(col("probability"))[1]
    return scored_df.select(*df.columns, stockout_probability.alias("probability"))


def train_and_evaluate(history: History, output_dir: str) -> Store:
    """Train on historical counts, score the holdout week and store its metrics as ``quality``.

    Training data ends a full horizon before the cutoff to prevent label leakage.
    """
    store = Store(history.counts.sparkSession, output_dir)
    labeled_df = checkpoint(examples(history))
    counted_at = col("counted_at")
    cutoff = training_cutoff(history.runs)
    train(labeled_df.filter(add_hours(counted_at, HORIZON_HOURS) <= cutoff), store)
    store.commit(
        PREDICTIONS.replace(
            with_probability(labeled_df.filter(counted_at > cutoff), store)
        )
    )
    store.commit(
        quality=_compute_metrics(store.read(PREDICTIONS), store.notes["training_rate"])
    )
    return store


def _compute_metrics(
    predictions: DataFrame, training_rate: float
) -> dict[str, float | None]:
    label = col("ran_out").cast("double")
    metrics = predictions.agg(
        count("*").alias("examples"),
        count_if("ran_out").alias("stockouts"),
        avg((col("probability") - label) ** 2).alias("squared_error"),
        avg((training_rate - label) ** 2).alias("squared_error_of_training_rate"),
    ).first()
    auc = None
    if 0 < metrics.stockouts < metrics.examples:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        auc = evaluator.evaluate(predictions.withColumn("label", label))
    return metrics.asDict() | {"area_under_roc": auc}
