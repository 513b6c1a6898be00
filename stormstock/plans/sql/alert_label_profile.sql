SELECT
    field_name,
    label,
    count(*) AS row_count,
    count(DISTINCT alert_id) AS alert_count,
    min(retrieved_at) AS first_seen_at,
    max(retrieved_at) AS last_seen_at,
    field_name = 'severity' AND label NOT IN ('Unknown', 'Minor', 'Moderate', 'Severe', 'Extreme')
        AS is_unranked
FROM (
    SELECT
        *,
        unnest(['event', 'severity', 'certainty', 'urgency']) AS field_name,
        unnest([event, severity, certainty, urgency]) AS label
    FROM county_alerts
)
GROUP BY field_name, label
