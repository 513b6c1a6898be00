WITH recounted AS (
    SELECT DISTINCT ON (facility_id)
        facility_id, county_fips, safety_stock_days,
        coalesce(counted.on_hand_units, synced.on_hand_units) AS on_hand_units,
        coalesce(counted.daily_demand_units, synced.daily_demand_units) AS daily_demand_units
    FROM (${facility_register_sync}) synced
    LEFT JOIN (${valid_counts}) counted USING (facility_id)
    WHERE action <> 'deleted'
    ORDER BY facility_id, counted_at DESC, count_id DESC
), figures AS (
    SELECT recounted.*, ifnull(highest_severity_rank, 0) AS highest_severity_rank
    FROM recounted
    LEFT JOIN (FROM (${county_weather}) WHERE as_of = (SELECT max(as_of) FROM report_runs))
        USING (county_fips)
), second_build AS (
    SELECT facility_id, row_number() OVER (ORDER BY -risk_score, facility_id) AS report_position,
        risk_score, risk_band
    FROM (${scores_of_figures})
), first_build AS (
    SELECT facility_id, row_number() OVER (ORDER BY -risk_score, facility_id) AS previous_position,
        risk_score AS previous_score, risk_band AS previous_band
    FROM (${risk_replay})
    WHERE as_of = (SELECT min(as_of) FROM (FROM report_runs ORDER BY as_of DESC LIMIT 2))
)
SELECT
    *,
    CASE
        WHEN previous_band IS NULL THEN 'added'
        WHEN risk_band IS NULL THEN 'removed'
        WHEN risk_band = previous_band THEN 'unchanged'
        WHEN risk_band = 'HIGH' OR previous_band = 'LOW' THEN 'raised'
        ELSE 'lowered'
    END AS change
FROM first_build
FULL JOIN second_build USING (facility_id)
