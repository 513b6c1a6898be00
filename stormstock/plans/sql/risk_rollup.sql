SELECT
    level,
    place,
    count(*) AS facility_count,
    count(*) FILTER (risk_band = 'HIGH') AS high_count,
    count(*) FILTER (risk_band = 'MEDIUM') AS medium_count,
    count(*) FILTER (risk_band = 'LOW') AS low_count,
    count(*) FILTER (supply_status = 'CRITICAL') AS critical_count,
    count(*) FILTER (active_alert_count > 0) AS alerted_count,
    count(*) FILTER (supply_status = 'CRITICAL' AND active_alert_count > 0)
        AS critical_alerted_count,
    avg(risk_score) AS mean_risk_score,
    max(risk_score) AS max_risk_score
FROM (
    SELECT
        *,
        unnest(['county', 'area', 'total']) AS level,
        unnest([county_fips, area, 'all']) AS place
    FROM (${facility_risk_with_area})
)
GROUP BY level, place
