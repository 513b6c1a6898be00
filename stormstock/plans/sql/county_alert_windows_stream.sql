SELECT
    window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    county_fips,
    count(DISTINCT alert_id) AS alert_count,
    count(DISTINCT alert_id) FILTER (severity_rank >= 3) AS severe_alert_count,
    max(severity_rank) AS highest_severity_rank
FROM (
    SELECT
        *,
        to_timestamp((floor(epoch(retrieved_at) / 43200) - unnest([0, 1])) * 43200) AS window_start
    FROM county_alerts
    WHERE retrieved_at
        BETWEEN coalesce(effective_at, retrieved_at) AND coalesce(expires_at, retrieved_at)
)
GROUP BY window_start, county_fips
