WITH figures AS (SELECT *, 0 AS highest_severity_rank FROM facilities)
SELECT
    facility_id, resource_type, days_of_supply, shortfall_points, supply_status,
    greatest(ceil(safety_stock_days * daily_demand_units) - on_hand_units, 0)::BIGINT
        AS needed_units,
    greatest(on_hand_units - ceil((safety_stock_days + 2) * daily_demand_units), 0)::BIGINT
        AS spare_units
FROM (${scores_of_figures})
