WITH figures AS (
    SELECT counted.*, county_fips, safety_stock_days, max(severity_rank) AS highest_severity_rank
    FROM (${valid_counts}) counted
    JOIN facilities USING (facility_id)
    JOIN county_alerts USING (county_fips)
    WHERE severity_rank >= 3
        AND retrieved_at BETWEEN counted_at - INTERVAL 12 HOUR AND counted_at
        AND counted_at
            BETWEEN coalesce(effective_at, counted_at) AND coalesce(expires_at, counted_at)
    GROUP BY ALL
)
SELECT count_id, facility_id, county_fips, counted_at, days_of_supply, highest_severity_rank
FROM (${scores_of_figures})
WHERE supply_status = 'CRITICAL'
