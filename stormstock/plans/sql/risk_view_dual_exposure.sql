SELECT *
FROM (${facility_risk})
WHERE supply_status = 'CRITICAL' AND highest_severity_rank >= 3
