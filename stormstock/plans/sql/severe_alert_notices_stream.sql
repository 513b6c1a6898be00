SELECT
    alert_id, county_fips,
    min(retrieved_at) AS first_seen_at,
    max(severity_rank) AS peak_severity_rank,
    facility_count, critical_count
FROM county_alerts
JOIN (${county_supply}) USING (county_fips)
WHERE severity_rank >= 3 AND retrieved_at <= coalesce(expires_at, retrieved_at)
GROUP BY ALL
