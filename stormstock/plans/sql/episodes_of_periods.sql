-- Merges the overlapping or touching rows of a preceding CTE "periods".
WITH beginnings AS (
    SELECT DISTINCT county_fips, period_start AS starts_at
    FROM periods own
    WHERE NOT EXISTS (
        FROM periods other
        WHERE other.county_fips = own.county_fips
            AND other.period_start < own.period_start AND own.period_start <= other.period_end
    )
)
SELECT
    periods.county_fips,
    starts_at,
    max(period_end) AS ends_at,
    count(DISTINCT alert_id) AS alert_count,
    max(severity_rank) AS peak_severity_rank
FROM periods
ASOF JOIN beginnings ON periods.county_fips = beginnings.county_fips AND period_start >= starts_at
GROUP BY ALL
