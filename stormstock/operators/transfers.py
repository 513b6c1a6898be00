"""Stock transfer planning between facilities in the same area, prioritized by risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, struct, when

from stormstock.functions import scoring
from stormstock.operators.geography import with_listed_area
from stormstock.scale.ordered import OrderedGroups, max_before, sum_before

POOL_KEYS = ["area", "resource_type"]


def with_need_and_offer(scores: DataFrame) -> DataFrame:
    """Add each facility's needed and offered units. Facilities under an alert offer 0."""
    offer = when(col("is_alerted"), 0).otherwise(scoring.spare_units())
    return scores.withColumns({"need": scoring.needed_units(), "offer": offer})


def plan_surplus_transfers(scores: DataFrame, counties: DataFrame) -> DataFrame:
    """Greedily allocate surplus from the largest donors to the highest-risk receivers.

    Cumulative sums replace a sequential loop by mapping needs and offers to two series of
    contiguous intervals. Each overlap between a need and an offer is a transfer. Every overlap
    begins at an interval's start, so each interval is matched to the most recently started
    interval in the other series.
    """
    is_donor = col("offer") > 0
    candidates = (
        with_need_and_offer(with_listed_area(scores, counties))
        .filter(is_donor | (col("need") > 0))
        .select(
            *POOL_KEYS,
            "facility_id",
            is_donor.alias("is_donor"),
            greatest("need", "offer").alias("units"),
            (-when(is_donor, col("offer")).otherwise(col("risk_score"))).alias("turn"),
        )
    )
    intervals = (
        OrderedGroups.of(candidates, [*POOL_KEYS, "is_donor"], ["turn", "facility_id"])
        .with_aggregates(start=sum_before("units"))
        .rows.withColumn("end", col("start") + col("units"))
        .drop("turn", "units")
    )
    interval = struct("end", "facility_id")
    offer_interval = when(col("is_donor"), interval)
    need_interval = when(~col("is_donor"), interval)
    donor = coalesce(offer_interval, "last_offer")
    receiver = coalesce(need_interval, "last_need")
    return (
        OrderedGroups.of(intervals, POOL_KEYS, ["start", "is_donor"])
        .with_aggregates(
            last_offer=max_before(offer_interval), last_need=max_before(need_interval)
        )
        .rows.filter((donor["end"] > col("start")) & (receiver["end"] > col("start")))
        .select(
            donor["facility_id"].alias("from_facility_id"),
            receiver["facility_id"].alias("to_facility_id"),
            *POOL_KEYS,
            (least(donor["end"], receiver["end"]) - col("start")).alias("units"),
        )
    )
