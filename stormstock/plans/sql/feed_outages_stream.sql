WITH failures AS (
    SELECT
        *,
        epoch_us(requested_at)
            - epoch_us(lag(requested_at) OVER (PARTITION BY office_id ORDER BY requested_at))
            AS pause
    FROM (SELECT DISTINCT response_id, office_id, requested_at, http_status FROM alert_responses)
    WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299
), numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > 12 * 3600e6) OVER (PARTITION BY office_id ORDER BY requested_at)
            AS outage
    FROM failures
)
SELECT
    office_id,
    min(requested_at) AS first_failure_at,
    max(requested_at) AS last_failure_at,
    count(*) AS failure_count,
    count(*) FILTER (http_status IS NULL) AS unanswered_count
FROM numbered
GROUP BY office_id, outage
