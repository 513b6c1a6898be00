SELECT
    facility_id,
    as_of,
    lag(as_of) OVER timeline AS previous_as_of,
    lag(risk_band) OVER timeline AS previous_band,
    risk_band,
    lag(risk_score) OVER timeline AS previous_score,
    risk_score,
    if(risk_band = 'HIGH' OR previous_band = 'LOW', 'UP', 'DOWN') AS direction,
    active_events
FROM (${risk_replay})
WINDOW timeline AS (PARTITION BY facility_id ORDER BY as_of)
QUALIFY previous_band <> risk_band
