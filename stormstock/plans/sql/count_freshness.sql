WITH newest AS (
    SELECT DISTINCT ON (facility_id)
        facility_id,
        counted_at,
        (epoch_us(as_of) - epoch_us(counted_at)) / 3600e6 AS age_hours,
        on_hand_units::BIGINT * 24 / daily_demand_units AS cover_hours
    FROM (SELECT *, (SELECT max(as_of) FROM report_runs) AS as_of FROM (${valid_counts}))
    WHERE counted_at <= as_of AND received_at <= as_of
    ORDER BY facility_id, counted_at DESC, count_id DESC
)
SELECT
    facility_id, counted_at, age_hours, cover_hours,
    if(counted_at IS NULL, 'never_counted', if(age_hours > cover_hours, 'outlived', 'fresh'))
        AS finding
FROM facilities
LEFT JOIN newest USING (facility_id)
