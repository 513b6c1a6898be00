SELECT
    county_fips,
    count(*) AS facility_count,
    count(*) FILTER (supply_status = 'CRITICAL') AS critical_count
FROM facilities
JOIN (${supply_shortfall}) USING (facility_id)
GROUP BY county_fips
