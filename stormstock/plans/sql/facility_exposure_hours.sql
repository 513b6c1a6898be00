WITH periods AS (${final_alert_periods}), stretches AS (
    SELECT county_fips, edge, lead(edge) OVER (PARTITION BY county_fips ORDER BY edge) AS next_edge
    FROM (SELECT DISTINCT county_fips, unnest([period_start, period_end]) AS edge FROM periods)
), covered AS (
    SELECT
        county_fips,
        (epoch_us(next_edge) - epoch_us(edge)) / 3600e6 AS duration,
        max(severity_rank) AS worst
    FROM stretches
    JOIN periods USING (county_fips)
    WHERE period_start <= edge AND next_edge <= period_end
    GROUP BY county_fips, edge, next_edge
)
SELECT
    facility_id,
    county_fips,
    ifnull(sum(duration), 0) AS alert_hours,
    ifnull(sum(duration) FILTER (worst >= 3), 0) AS severe_hours,
    ifnull(sum(duration * 10 * worst), 0) AS weather_point_hours
FROM facilities
LEFT JOIN covered USING (county_fips)
GROUP BY facility_id, county_fips
