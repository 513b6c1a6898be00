WITH listings AS (${listings_at_runs})
SELECT
    as_of,
    county_fips,
    count(*) FILTER (old_rank IS NULL) AS added,
    count(*) FILTER (new_rank IS NULL) AS removed,
    count(*) FILTER (new_rank > old_rank) AS raised,
    count(*) FILTER (new_rank < old_rank) AS lowered,
    count(*) FILTER (new_rank = old_rank) AS unchanged
FROM (SELECT as_of, county_fips, alert_id, severity_rank AS new_rank FROM listings)
FULL JOIN (
    SELECT next_as_of AS as_of, county_fips, alert_id, severity_rank AS old_rank FROM listings
) USING (as_of, county_fips, alert_id)
WHERE as_of > (SELECT min(as_of) FROM report_runs)
GROUP BY as_of, county_fips
