WITH served AS (SELECT county_fips FROM (${facility_risk}) WHERE supply_status <> 'CRITICAL')
SELECT
    as_of,
    area,
    sum(people)::BIGINT AS population,
    sum(if(active_alert_count > 0, people, 0))::BIGINT AS alerted_population,
    sum(if(highest_severity_rank >= 3, people, 0))::BIGINT AS severe_population,
    sum(if(highest_severity_rank >= 3 AND county_fips NOT IN (FROM served), people, 0))::BIGINT
        AS unserved_population
FROM (
    SELECT
        *,
        ifnull(population, 0) AS people,
        unnest((SELECT list(as_of) FROM report_runs)) AS as_of
    FROM counties
)
LEFT JOIN (${county_weather}) USING (as_of, county_fips)
GROUP BY as_of, area
