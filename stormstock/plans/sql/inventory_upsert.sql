SELECT DISTINCT ON (facility_id)
    facility_id, name, county_fips, resource_type,
    coalesce(counted.on_hand_units, facilities.on_hand_units) AS on_hand_units,
    coalesce(counted.daily_demand_units, facilities.daily_demand_units) AS daily_demand_units,
    safety_stock_days, count_id, counted_at
FROM facilities
LEFT JOIN (${valid_counts}) counted USING (facility_id)
ORDER BY facility_id, counted_at DESC, count_id DESC
