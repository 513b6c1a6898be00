"""Predict a severity rank from an alert's other labels, for alerts that would score zero."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    concat,
    count,
    lit,
    split,
    struct,
)

from stormstock.models.holdout import training_cutoff
from stormstock.operators.runs import RunCalendar
from stormstock.scale.staging import checkpoint
from stormstock.sources.store import Store, Table

SUGGESTIONS = Table(
    "suggestions", "alert_id string, known_rank int, predicted_rank int"
)

_LOWEST_RANK = 1


def examples(alerts: DataFrame) -> DataFrame:
    """Return one row per alert with its rank, first retrieval and ``terms`` from its latest labels.

    The event name is tokenized so that words like "Warning" generalize to unseen events.
    """
    latest = F.max(struct("retrieved_at", "event", "certainty", "urgency"))
    label_terms = [
        concat(lit(f"{name}="), latest[name]) for name in ("certainty", "urgency")
    ]
    return alerts.groupBy("alert_id").agg(
        F.max("severity_rank").alias("known_rank"),
        F.min("retrieved_at").alias("first_seen_at"),
        array_union(split(latest["event"], r"\s+"), array(*label_terms)).alias("terms"),
    )


def train_and_evaluate(alerts: DataFrame, runs: RunCalendar, output_dir: str) -> Store:
    """Train on ranked alerts up to the cutoff and store a predicted rank for every other alert.

    Accuracy on ranked alerts after the cutoff is recorded as ``quality``. Alerts with the same
    terms and rank form one weighted example, so training cost doesn't grow with alert volume.
    """
    store = Store(alerts.sparkSession, output_dir)
    known_rank = col("known_rank")
    seen_by_cutoff = (col("first_seen_at") <= training_cutoff(runs)).eqNullSafe(True)
    is_training = seen_by_cutoff & (known_rank >= _LOWEST_RANK)
    per_alert = checkpoint(examples(alerts))
    train_df = checkpoint(
        per_alert.filter(is_training).groupBy("terms", known_rank).count()
    )
    inference_df = per_alert.filter(~is_training)

    counts_by_rank = dict(train_df.groupBy(known_rank).sum("count").collect())
    majority_rank = max(
        sorted(counts_by_rank), key=counts_by_rank.get, default=_LOWEST_RANK
    )
    predicted_rank = lit(majority_rank)
    if len(counts_by_rank) > 1:
        stages = [
            HashingTF(inputCol="terms", outputCol="features", numFeatures=4096),
            LogisticRegression(weightCol="count", maxIter=20, regParam=1e-3, tol=1e-4),
        ]
        model = Pipeline(stages=stages).fit(
            train_df.withColumn("label", known_rank - _LOWEST_RANK)
        )
        inference_df = model.transform(inference_df)
        predicted_rank = col("prediction").cast("int") + _LOWEST_RANK
    store.commit(
        SUGGESTIONS.replace(inference_df.withColumn("predicted_rank", predicted_rank))
    )

    metrics = (
        store.read(SUGGESTIONS)
        .filter(known_rank >= _LOWEST_RANK)
        .agg(
            count("*").alias("alerts"),
            avg((known_rank == col("predicted_rank")).cast("int")).alias("accuracy"),
            avg((known_rank == majority_rank).cast("int")).alias(
                "accuracy_of_commonest_rank"
            ),
        )
    )
    store.commit(quality=metrics.first().asDict())
    return store
