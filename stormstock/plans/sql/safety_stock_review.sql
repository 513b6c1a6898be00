WITH periods AS (FROM (${final_alert_periods}) WHERE severity_rank >= 3), lengths AS (
    SELECT
        county_fips,
        count(*) AS episode_count,
        quantile_cont((epoch_us(ends_at) - epoch_us(starts_at)) / 86400e6, 0.9) AS episode_days
    FROM (${episodes_of_periods})
    GROUP BY county_fips
)
SELECT
    facility_id, county_fips, safety_stock_days, episode_count, episode_days,
    ceil(round((episode_days - safety_stock_days) * daily_demand_units, 6))::BIGINT AS extra_units
FROM facilities
JOIN lengths USING (county_fips)
WHERE extra_units > 0
