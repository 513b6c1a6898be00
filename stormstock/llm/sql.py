"""DuckDB reference SQL for the boilerplate removal and quality queries, with default settings."""

_LINES = r"""
    texts AS (SELECT DISTINCT source, coalesce(text, '') AS page FROM documents),
    split AS (SELECT *, string_split(page, chr(10)) AS parts FROM texts),
    raw_lines AS (
        SELECT source, page, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM split
    ),
    forms AS (
        SELECT *, lower(trim(regexp_replace(
            regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g'), '[0-9]+', '0', 'g'), ' ')) AS form
        FROM raw_lines
    ),
    lines AS (
        SELECT *,
            count(DISTINCT page) FILTER (form <> '') OVER (PARTITION BY source, form) AS pages,
            count(DISTINCT page) OVER (PARTITION BY source) AS host_pages
        FROM forms
    )
"""

TEXTS_WITHOUT_BOILERPLATE = f"""
    WITH {_LINES},
    judged AS (SELECT *, pages >= 5 AND pages / host_pages > 0.005 AS goes FROM lines),
    cleaned AS (
        SELECT source, page,
            string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes) AS rest,
            count(*) FILTER (goes) AS n_removed_lines
        FROM judged GROUP BY ALL
    )
    SELECT doc_id, d.source,
        CASE WHEN d.text IS NOT NULL THEN coalesce(rest, '') END AS text, n_removed_lines
    FROM documents d
    JOIN cleaned c ON d.source IS NOT DISTINCT FROM c.source AND coalesce(d.text, '') = c.page
"""

QUALITY_VERDICTS = rf"""
    WITH {_LINES},
    worded AS (
        SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
            pages > CASE WHEN length(form) <= 100 THEN 5 ELSE 20 END AS goes
        FROM lines
    ),
    by_line AS (
        SELECT source, page, sum(words)::BIGINT AS n_words,
            count(*) FILTER (words > 0) - count(DISTINCT line) FILTER (words > 0) AS n_dup_lines,
            count(*) FILTER (goes) AS n_removed_lines,
            coalesce(sum(words) FILTER (NOT goes), 0)::BIGINT AS n_words_left
        FROM worded GROUP BY ALL
    ),
    words AS (SELECT DISTINCT page, regexp_extract_all(page, '[^\x20\x09-\x0D]+') AS w FROM texts),
    windows AS (
        SELECT md5(page) AS page_hash, unnest(range(1, len(w) - 3)) AS first,
            unnest([w[i:i + 4] FOR i IN range(1, len(w) - 3)]) AS five
        FROM words
    ),
    recurring AS (FROM windows QUALIFY count(*) OVER (PARTITION BY page_hash, five) > 1),
    repeats AS (
        SELECT page_hash, count(DISTINCT first + step) AS covered
        FROM recurring, range(5) AS steps(step) GROUP BY ALL
    )
    SELECT doc_id, n_words,
        length(regexp_replace(page, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(page, '[#*$%&|<>]')) AS n_symbols,
        n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        NOT base_failed AND n_words_left >= 10 AND 100 * n_words_left >= 30 * n_words AS kept,
        n_removed_lines, n_words_left
    FROM documents d
    JOIN by_line b ON d.source IS NOT DISTINCT FROM b.source AND coalesce(d.text, '') = b.page
    LEFT JOIN repeats ON page_hash = md5(page)
"""
