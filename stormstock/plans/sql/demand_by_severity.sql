WITH observations AS (
    SELECT
        facility_id, resource_type, county_fips, as_of,
        counted.daily_demand_units / facilities.daily_demand_units AS ratio
    FROM (${usable_counts}) counted
    JOIN facilities USING (facility_id)
    ASOF JOIN report_runs ON counted_at >= as_of
)
SELECT
    resource_type,
    ifnull(highest_severity_rank, 0) AS severity_rank,
    count(*) AS observation_count,
    count(DISTINCT facility_id) AS facility_count,
    avg(ratio) AS mean_ratio,
    median(ratio) AS median_ratio
FROM observations
LEFT JOIN (${county_weather}) USING (as_of, county_fips)
GROUP BY ALL
