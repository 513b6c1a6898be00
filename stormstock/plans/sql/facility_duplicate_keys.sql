SELECT
    facility_id,
    count(*) AS record_count,
    count(
        DISTINCT (
            name, county_fips, resource_type, on_hand_units, daily_demand_units, safety_stock_days
        )
    ) AS version_count,
    min(row_id) AS first_row_id,
    max(row_id) AS last_row_id
FROM (${register_cells})
GROUP BY facility_id
HAVING count(*) > 1
