SELECT
    alert_id,
    max(worst) AS severity_rank,
    count(*) AS county_count,
    sum(ifnull(facility_count, 0))::BIGINT AS facility_count,
    sum(ifnull(critical_count, 0))::BIGINT AS critical_count,
    sum(ifnull(population, 0))::BIGINT AS population
FROM (
    SELECT alert_id, county_fips, max(severity_rank) AS worst
    FROM (${active_alerts})
    GROUP BY ALL
)
LEFT JOIN (${county_supply}) USING (county_fips)
LEFT JOIN counties USING (county_fips)
GROUP BY alert_id
