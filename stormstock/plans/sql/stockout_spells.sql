WITH surrounded AS (
    SELECT
        *,
        max(counted_at) FILTER (on_hand_units > 0)
            OVER (PARTITION BY facility_id ORDER BY counted_at) AS last_stocked_at,
        min(counted_at) FILTER (on_hand_units > 0)
            OVER (PARTITION BY facility_id ORDER BY counted_at DESC) AS restocked_at
    FROM (${usable_counts})
)
SELECT
    facility_id,
    last_stocked_at,
    min(counted_at) AS empty_since,
    restocked_at,
    count(*) AS empty_counts,
    (epoch_us(restocked_at) - epoch_us(empty_since)) / 3600e6 AS hours_empty
FROM surrounded
WHERE on_hand_units = 0
GROUP BY facility_id, last_stocked_at, restocked_at
