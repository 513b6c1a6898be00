WITH figures AS (
    SELECT inventory.*, highest_severity_rank
    FROM (${inventory_upsert}) inventory
    JOIN (${facility_risk}) USING (facility_id)
)
SELECT
    facility_id, count_id, counted_at, on_hand_units, daily_demand_units, days_of_supply,
    highest_severity_rank, supply_status, risk_score, risk_band
FROM (${scores_of_figures})
