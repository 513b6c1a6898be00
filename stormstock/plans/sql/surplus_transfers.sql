WITH members AS (
    SELECT
        facility_id, area, resource_type, risk_score, active_alert_count, needed_units, spare_units
    FROM (${facility_risk})
    JOIN (${supply_shortfall}) USING (facility_id, resource_type)
    JOIN counties USING (county_fips)
), receivers AS (
    SELECT
        *,
        sum(needed_units) OVER (PARTITION BY area, resource_type ORDER BY -risk_score, facility_id)
            AS total
    FROM members
    WHERE needed_units > 0
), donors AS (
    SELECT
        *,
        sum(spare_units) OVER (PARTITION BY area, resource_type ORDER BY -spare_units, facility_id)
            AS total
    FROM members
    WHERE spare_units > 0 AND active_alert_count = 0
)
SELECT
    donors.facility_id AS from_facility_id,
    receivers.facility_id AS to_facility_id,
    area,
    resource_type,
    (
        least(donors.total, receivers.total)
        - greatest(donors.total - donors.spare_units, receivers.total - receivers.needed_units)
    )::BIGINT AS units
FROM donors
JOIN receivers USING (area, resource_type)
WHERE units > 0
