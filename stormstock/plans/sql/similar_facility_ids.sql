WITH spellings AS (
    SELECT facility_id, min(row_id) AS first_row_id
    FROM (${register_cells})
    GROUP BY facility_id
)
SELECT *, first(facility_id) OVER alike AS first_spelling
FROM spellings
WINDOW alike AS (
    PARTITION BY lower(regexp_replace(facility_id, '[\p{Z}\x09-\x0D\x85]', '', 'g'))
    ORDER BY first_row_id
)
QUALIFY first_spelling <> facility_id
