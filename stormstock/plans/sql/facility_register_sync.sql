WITH incoming AS (SELECT * EXCLUDE (row_id) FROM (${facility_load}))
SELECT *, 'unchanged' AS action FROM (FROM incoming INTERSECT FROM facilities)
UNION ALL
SELECT *, if(facility_id IN (SELECT facility_id FROM facilities), 'updated', 'inserted')
FROM (FROM incoming EXCEPT FROM facilities)
UNION ALL
SELECT *, if(facility_id IN (SELECT facility_id FROM (${register_cells})), 'held', 'deleted')
FROM facilities
ANTI JOIN incoming USING (facility_id)
