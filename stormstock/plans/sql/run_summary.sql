SELECT
    as_of,
    (SELECT count(*) FROM county_alerts WHERE retrieved_at = history.as_of) AS alert_rows,
    (SELECT count(*) FROM (${alerts_active_at_runs}) WHERE retrieved_at = history.as_of)
        AS active_rows,
    count(*) AS facility_count,
    count(*) FILTER (active_alert_count > 0) AS alerted_count,
    count(*) FILTER (risk_band = 'HIGH') AS high_count,
    count(*) FILTER (risk_band = 'MEDIUM') AS medium_count,
    count(*) FILTER (risk_band = 'LOW') AS low_count
FROM (${risk_replay}) history
GROUP BY as_of
