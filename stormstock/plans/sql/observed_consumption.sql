WITH steps AS (
    SELECT
        facility_id,
        on_hand_units - lead(on_hand_units) OVER timeline AS fall,
        (epoch_us(lead(counted_at) OVER timeline) - epoch_us(counted_at)) / 86400e6 AS step_days
    FROM (${usable_counts})
    WINDOW timeline AS (PARTITION BY facility_id ORDER BY counted_at)
    QUALIFY fall IS NOT NULL
)
SELECT
    facility_id,
    count(*) FILTER (fall < 0) AS restock_count,
    ifnull(sum(fall) FILTER (fall >= 0), 0)::BIGINT AS consumed_units,
    ifnull(sum(step_days) FILTER (fall >= 0), 0) AS observed_days,
    consumed_units / nullif(observed_days, 0) AS units_per_day,
    units_per_day / daily_demand_units AS demand_ratio
FROM steps
JOIN facilities USING (facility_id)
GROUP BY facility_id, daily_demand_units
