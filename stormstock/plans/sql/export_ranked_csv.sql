SELECT row_number() OVER (ORDER BY -risk_score, facility_id) AS report_position, *
FROM (${facility_risk})
