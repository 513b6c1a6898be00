SELECT
    area, resource_type,
    row_number() OVER (PARTITION BY area, resource_type ORDER BY -risk_score, facility_id)::INT
        AS place,
    facility_id, county_fips, supply_status, risk_score, risk_band
FROM (${facility_risk_with_area})
QUALIFY place <= 10
