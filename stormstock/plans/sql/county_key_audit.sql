SELECT
    county_fips,
    area,
    ifnull(stocked, 0) AS facility_count,
    ifnull(alerted, 0) AS alert_count,
    CASE
        WHEN area IS NULL THEN 'unlisted_code'
        WHEN stocked IS NULL AND alerted IS NULL THEN 'unused'
        WHEN stocked IS NULL THEN 'no_facility'
        WHEN alerted IS NULL THEN 'never_alerted'
        ELSE 'matched'
    END AS finding
FROM counties
FULL JOIN (SELECT county_fips, count(*) AS stocked FROM facilities GROUP BY ALL) USING (county_fips)
FULL JOIN (SELECT county_fips, count(DISTINCT alert_id) AS alerted FROM county_alerts GROUP BY ALL)
    USING (county_fips)
