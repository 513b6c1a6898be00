SELECT
    as_of,
    county_fips,
    count(DISTINCT alert_id) AS active_alert_count,
    max(severity_rank) AS highest_severity_rank,
    last(severity ORDER BY severity_rank, severity) AS highest_severity,
    array_to_string(list_sort(list_distinct(list(event))), '; ') AS active_events
FROM (${alerts_active_at_runs})
GROUP BY as_of, county_fips
