SELECT
    as_of,
    scheduled.* EXCLUDE (as_of),
    ifnull(active_alert_count, 0) AS active_alert_count,
    ifnull(highest_severity_rank, 0) AS highest_severity_rank,
    ifnull(highest_severity, 'None') AS highest_severity,
    ifnull(active_events, 'None') AS active_events
FROM (SELECT *, unnest((SELECT list(as_of) FROM report_runs)) AS as_of FROM facilities) scheduled
LEFT JOIN (${county_weather}) USING (as_of, county_fips)
