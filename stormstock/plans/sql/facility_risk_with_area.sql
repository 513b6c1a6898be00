SELECT risk.*, coalesce(area, 'unlisted') AS area
FROM (${facility_risk}) risk
LEFT JOIN counties USING (county_fips)
