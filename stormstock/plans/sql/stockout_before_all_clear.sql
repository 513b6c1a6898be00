WITH last_to_end AS (
    SELECT DISTINCT ON (county_fips) county_fips, expires_at AS all_clear_at, retrieved_at
    FROM (${active_alerts})
    ORDER BY county_fips, expires_at DESC NULLS FIRST
)
SELECT
    facility_id, county_fips, all_clear_at,
    (epoch_us(all_clear_at) - epoch_us(retrieved_at)) / 3600e6 AS hours_to_clear,
    on_hand_units::BIGINT * 24 / daily_demand_units AS hours_of_supply
FROM facilities
JOIN last_to_end USING (county_fips)
WHERE all_clear_at IS NULL OR hours_of_supply < hours_to_clear
