SELECT
    as_of, facility_id, risk_band, highest_severity_rank, risk_score,
    bool_or(later.on_hand_units = 0) AS ran_out
FROM (${point_in_time_risk})
JOIN (${usable_counts}) later USING (facility_id)
WHERE counted_at > as_of AND counted_at <= as_of + INTERVAL 72 HOUR
GROUP BY ALL
