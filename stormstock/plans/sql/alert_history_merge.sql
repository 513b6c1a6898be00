WITH marked AS (
    SELECT
        *,
        lag((run + 1, severity_rank, effective_at, expires_at))
            OVER (PARTITION BY alert_id, county_fips ORDER BY run)
            IS DISTINCT FROM (run, severity_rank, effective_at, expires_at) AS is_new
    FROM (${listings_at_runs})
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY alert_id, county_fips ORDER BY run) AS edition
    FROM marked
)
SELECT
    alert_id, county_fips,
    min(as_of) AS valid_from,
    last(next_as_of ORDER BY run) AS valid_to,
    severity_rank, effective_at, expires_at
FROM numbered
GROUP BY alert_id, county_fips, edition, severity_rank, effective_at, expires_at
