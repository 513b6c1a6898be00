"""Calibrate risk scores to stock-out probabilities using backtest cases."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, rint, try_divide

from stormstock.functions.scoring import MAX_SCORE
from stormstock.scale.staging import checkpoint_with_size
from stormstock.sources.store import Store, Table

# One row for every score from 0.0 to 100.0. Scores without cases are interpolated.
CALIBRATION = Table(
    "calibration",
    "score_tenths int, case_count bigint, stockout_count bigint, stockout_probability double",
)


def _score_tenths() -> Column:
    return rint(col("risk_score") * 10).cast("int").alias("score_tenths")


def calibrate(cases: DataFrame, folder: str) -> Store:
    """Fit an isotonic regression from risk score to stock-out probability and store the mapping.

    Cases are aggregated by score first, so the fit uses at most 1,001 rows regardless of input size.
    """
    store = Store(cases.sparkSession, folder)
    score_counts = checkpoint_with_size(
        cases.groupBy(_score_tenths()).agg(
            count("*").alias("case_count"), count_if("ran_out").alias("stockout_count")
        )
    )
    if not score_counts.row_count:
        store.commit(CALIBRATION.replace(CALIBRATION.empty(store.spark)))
        return store

    score_grid = store.spark.range(10 * MAX_SCORE + 1, numPartitions=1).select(
        col("id").cast("int").alias("score_tenths"),
        col("id").cast("double").alias("score"),
    )
    scores = score_grid.join(score_counts.rows, "score_tenths", "left").fillna(0)
    rates = scores.withColumn(
        "rate", try_divide("stockout_count", "case_count")
    ).dropna()
    model = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="case_count",
        predictionCol="stockout_probability",
    ).fit(rates)
    store.commit(CALIBRATION.replace(model.transform(scores)))
    return store


def with_stockout_probability(report: DataFrame, store: Store) -> DataFrame:
    """Add the stored ``stockout_probability`` to any DataFrame with a ``risk_score`` column."""
    return (
        report.select("*", _score_tenths())
        .join(store.read(CALIBRATION), "score_tenths", "left")
        .select(*report.columns, "stockout_probability")
    )
