WITH centred AS (
    SELECT *, median(on_hand_units::DOUBLE) OVER (PARTITION BY facility_id) AS median_units
    FROM (${usable_counts})
    QUALIFY count(*) OVER (PARTITION BY facility_id) >= 5
)
SELECT
    count_id, facility_id, counted_at, on_hand_units, median_units,
    median(abs(on_hand_units - median_units)) OVER (PARTITION BY facility_id) AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND abs(on_hand_units - median_units) > 8 * median_deviation
