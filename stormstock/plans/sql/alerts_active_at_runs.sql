SELECT county_alerts.*, as_of
FROM county_alerts
JOIN report_runs ON retrieved_at = as_of
WHERE as_of BETWEEN coalesce(effective_at, as_of) AND coalesce(expires_at, as_of)
