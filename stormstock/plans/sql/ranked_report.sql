SELECT *
FROM (${facility_risk})
ORDER BY -risk_score, facility_id
