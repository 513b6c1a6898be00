WITH occurrences AS (
    SELECT *, count(*) OVER (PARTITION BY event) AS total
    FROM (SELECT DISTINCT as_of, county_fips, event FROM (${alerts_active_at_runs}))
), shared AS (
    SELECT
        a.event AS event_a, b.event AS event_b, a.total + b.total AS totals, county_fips,
        count(*) AS occasions
    FROM occurrences a
    JOIN occurrences b USING (as_of, county_fips)
    WHERE a.event < b.event
    GROUP BY ALL
)
SELECT
    event_a,
    event_b,
    sum(occasions)::BIGINT AS occasion_count,
    count(*) AS county_count,
    sum(ifnull(facility_count, 0))::BIGINT AS facility_count,
    occasion_count / (totals - occasion_count) AS overlap
FROM shared
LEFT JOIN (${county_supply}) USING (county_fips)
GROUP BY event_a, event_b, totals
