WITH periods AS (${final_alert_periods})
FROM (${episodes_of_periods})
