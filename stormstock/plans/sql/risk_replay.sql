WITH figures AS (${facility_weather_at_runs})
SELECT
    as_of, facility_id, county_fips, days_of_supply, active_alert_count, highest_severity_rank,
    highest_severity, active_events, supply_status, risk_score, risk_band
FROM (${scores_of_figures})
