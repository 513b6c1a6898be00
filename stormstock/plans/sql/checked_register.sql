WITH parsed AS (
    SELECT
        row_id, facility_id, name, county_fips, resource_type,
        try_cast(regexp_extract(on_hand_units, '\A[\s\pZ]*([+-]?\d+)[\s\pZ]*\z', 1) AS INT)
            AS on_hand_units,
        try_cast(regexp_extract(daily_demand_units, '\A[\s\pZ]*([+-]?\d+)[\s\pZ]*\z', 1) AS INT)
            AS daily_demand_units,
        try_cast(
            regexp_extract(safety_stock_days, '\A[\s\pZ]*([+-]?[\d.]+([eE][+-]?\d+)?)[\s\pZ]*\z', 1)
            AS DOUBLE
        ) AS safety_stock_days
    FROM (${register_cells})
)
SELECT
    *,
    CASE
        WHEN on_hand_units IS NULL THEN 'invalid_number:on_hand_units'
        WHEN daily_demand_units IS NULL THEN 'invalid_number:daily_demand_units'
        WHEN isfinite(safety_stock_days) IS NOT TRUE THEN 'invalid_number:safety_stock_days'
        WHEN NOT regexp_full_match(county_fips, '\d{5}') THEN 'invalid_county'
        WHEN on_hand_units < 0 THEN 'negative_on_hand'
        WHEN daily_demand_units <= 0 THEN 'non_positive_demand'
        WHEN safety_stock_days < 0 THEN 'negative_safety_stock'
    END AS error_code
FROM parsed
