-- Scores a preceding CTE "figures" that has stock, demand, safety stock and a severity rank.
SELECT
    *,
    round(on_hand_units / daily_demand_units * 100) / 100 AS days_of_supply,
    if(
        days_of_supply < safety_stock_days,
        (safety_stock_days - days_of_supply) / safety_stock_days * 60,
        0
    ) AS shortfall_points,
    shortfall_points + 10 * highest_severity_rank AS points,
    CASE
        WHEN days_of_supply < safety_stock_days THEN 'CRITICAL'
        WHEN days_of_supply < safety_stock_days + 2 THEN 'WATCH'
        ELSE 'STABLE'
    END AS supply_status,
    round(points * 10) / 10 AS risk_score,
    CASE WHEN points >= 60 THEN 'HIGH' WHEN points >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_band
FROM figures
