SELECT
    alert_id, county_fips, run, as_of, next_as_of,
    max(severity_rank) AS severity_rank,
    first(effective_at ORDER BY effective_at NULLS FIRST) AS effective_at,
    first(expires_at ORDER BY expires_at DESC NULLS FIRST) AS expires_at
FROM county_alerts
JOIN (${numbered_runs}) ON retrieved_at = as_of
GROUP BY alert_id, county_fips, run, as_of, next_as_of
