SELECT
    alert_id, county_fips, severity_rank,
    coalesce(effective_at, min(retrieved_at) OVER sightings) AS period_start,
    coalesce(expires_at, retrieved_at) AS period_end
FROM county_alerts
WINDOW sightings AS (PARTITION BY alert_id, county_fips)
QUALIFY retrieved_at = max(retrieved_at) OVER sightings AND period_start <= period_end
