SELECT DISTINCT ON (facility_id, counted_at) *
FROM (${valid_counts})
ORDER BY facility_id, counted_at, count_id DESC
