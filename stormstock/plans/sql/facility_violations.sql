SELECT row_id, facility_id, error_code
FROM (${checked_register})
WHERE error_code IS NOT NULL
