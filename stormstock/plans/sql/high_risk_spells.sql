SELECT
    facility_id,
    min(as_of) AS first_as_of,
    max(as_of) AS last_as_of,
    count(*) AS run_count,
    max(risk_score) AS peak_score,
    max(as_of) = (SELECT max(as_of) FROM report_runs) AS is_ongoing
FROM (
    SELECT
        *,
        count(*) FILTER (risk_band <> 'HIGH') OVER (PARTITION BY facility_id ORDER BY as_of)
            AS breaks
    FROM (${risk_replay})
)
WHERE risk_band = 'HIGH'
GROUP BY facility_id, breaks
