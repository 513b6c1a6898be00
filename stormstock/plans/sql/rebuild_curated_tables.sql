WITH sizes AS (
    SELECT as_of, count(alert_id) AS alert_rows
    FROM report_runs
    LEFT JOIN county_alerts ON retrieved_at = as_of
    GROUP BY as_of
), builds AS (
    SELECT
        unnest([1, 2, 3, 4]) AS build_number,
        unnest([min(as_of), first(as_of ORDER BY alert_rows, as_of), max(as_of), max(as_of)])
            AS as_of
    FROM sizes
)
SELECT
    build_number, as_of, alert_rows,
    (SELECT count(*) FROM facilities) AS facility_count,
    1::BIGINT AS run_rows
FROM builds
JOIN sizes USING (as_of)
