WITH figures AS (
    SELECT DISTINCT ON (as_of, declared.facility_id)
        as_of, declared.facility_id, count_id, safety_stock_days, highest_severity_rank,
        coalesce(counted.on_hand_units, declared.on_hand_units) AS on_hand_units,
        coalesce(counted.daily_demand_units, declared.daily_demand_units) AS daily_demand_units
    FROM (${facility_weather_at_runs}) declared
    LEFT JOIN (${valid_counts}) counted
        ON counted.facility_id = declared.facility_id
        AND counted_at <= as_of AND received_at <= as_of
    ORDER BY as_of, declared.facility_id, counted_at DESC, count_id DESC
)
SELECT
    as_of, facility_id, count_id, on_hand_units, daily_demand_units, days_of_supply,
    highest_severity_rank, supply_status, risk_score, risk_band
FROM (${scores_of_figures})
