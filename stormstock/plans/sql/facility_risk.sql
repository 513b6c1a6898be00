SELECT facilities.*, history.* EXCLUDE (as_of, facility_id, county_fips)
FROM facilities
JOIN (${risk_replay}) history USING (facility_id)
WHERE as_of = (SELECT max(as_of) FROM report_runs)
