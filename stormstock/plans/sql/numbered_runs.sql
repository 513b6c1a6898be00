SELECT
    as_of,
    row_number() OVER (ORDER BY as_of) AS run,
    lead(as_of) OVER (ORDER BY as_of) AS next_as_of
FROM report_runs
