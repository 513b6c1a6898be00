SELECT DISTINCT ON (facility_id) * EXCLUDE (error_code)
FROM (${checked_register})
WHERE error_code IS NULL
ORDER BY facility_id, row_id
