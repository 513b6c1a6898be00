SELECT DISTINCT *
FROM stock_counts
WHERE on_hand_units >= 0 AND daily_demand_units > 0
