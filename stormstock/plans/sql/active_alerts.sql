SELECT * EXCLUDE (as_of)
FROM (${alerts_active_at_runs})
WHERE as_of = (SELECT max(as_of) FROM report_runs)
