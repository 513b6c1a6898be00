SELECT
    event,
    count(*) AS alert_count,
    count(*) FILTER (notice > 0) AS advance_count,
    median(notice) AS median_lead_hours,
    median(duration) AS median_duration_hours,
    quantile_cont(duration, 0.9) AS p90_duration_hours
FROM (
    SELECT
        event,
        (epoch_us(min(effective_at)) - epoch_us(min(retrieved_at))) / 3600e6 AS notice,
        (epoch_us(max(expires_at)) - epoch_us(min(effective_at))) / 3600e6 AS duration
    FROM county_alerts
    WHERE expires_at >= effective_at
    GROUP BY alert_id, event
)
GROUP BY event
