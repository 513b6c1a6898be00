WITH listed AS (
    SELECT *, retrieved_at + to_hours(hours_ahead) AS instant
    FROM (SELECT *, unnest([0, 12, 24, 48, 72]) AS hours_ahead FROM county_alerts)
    WHERE retrieved_at = (SELECT max(as_of) FROM report_runs)
), coming AS (
    SELECT hours_ahead, county_fips, count(DISTINCT alert_id) AS alerts, max(severity_rank) AS worst
    FROM listed
    WHERE instant BETWEEN coalesce(effective_at, instant) AND coalesce(expires_at, instant)
    GROUP BY ALL
), figures AS (
    SELECT
        facility_id, hours_ahead, daily_demand_units, safety_stock_days,
        greatest(on_hand_units - daily_demand_units::BIGINT * hours_ahead // 24, 0)::INT
            AS on_hand_units,
        ifnull(alerts, 0) AS active_alert_count,
        ifnull(worst, 0) AS highest_severity_rank
    FROM (SELECT *, unnest([0, 12, 24, 48, 72]) AS hours_ahead FROM facilities)
    LEFT JOIN coming USING (hours_ahead, county_fips)
)
SELECT
    facility_id, hours_ahead, on_hand_units AS projected_units, days_of_supply, active_alert_count,
    highest_severity_rank, supply_status, risk_score, risk_band
FROM (${scores_of_figures})
