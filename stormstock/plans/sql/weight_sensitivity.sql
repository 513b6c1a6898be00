WITH trials AS (
    SELECT
        *,
        if(
            days_of_supply < safety_stock_days,
            (safety_stock_days - days_of_supply) / safety_stock_days * supply_weight,
            0
        ) + highest_severity_rank / 4 * (100 - supply_weight) AS trial_score
    FROM (SELECT *, unnest([30, 40, 50, 60, 70, 80]) AS supply_weight FROM (${facility_risk}))
)
SELECT
    supply_weight,
    risk_band AS base_band,
    CASE WHEN trial_score >= 60 THEN 'HIGH' WHEN trial_score >= 30 THEN 'MEDIUM' ELSE 'LOW' END
        AS trial_band,
    count(*) AS facility_count,
    avg(trial_score) AS mean_trial_score
FROM trials
GROUP BY ALL
