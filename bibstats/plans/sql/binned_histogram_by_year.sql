WITH kept AS (
    SELECT *, len(contributors) AS n_authors
    FROM (
        SELECT *,
               list_filter(coalesce(CASE WHEN pub_type IN ('book', 'proceedings') THEN editors ELSE authors END,
                                    []::VARCHAR[]),
                           lambda x: x IS NOT NULL) AS contributors
        FROM publications
        WHERE pub_type IN ('article', 'inproceedings', 'proceedings', 'book', 'incollection',
                           'phdthesis', 'mastersthesis')
    )
    WHERE len(contributors) > 0
),
strata AS (
    SELECT *,
           years[1] AS year,
           journals[1] AS journal,
           CASE WHEN pub_type IN ('inproceedings', 'proceedings') THEN booktitles[1] END AS conference,
           coalesce(journals[1], booktitles[1]) AS venue
    FROM kept
),
auth AS (
    SELECT pub_key, pub_type, year, venue, n_authors, contributors,
           unnest(contributors) AS author,
           generate_subscripts(contributors, 1) - 1 AS position
    FROM strata
),
credited AS (
    SELECT *,
           regexp_replace(lower(author), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS norm,
           CASE WHEN n_authors = 1 THEN 1.0
                WHEN position = 0 THEN 5.0 / (4.0 * n_authors)
                WHEN position = n_authors - 1 THEN 3.0 / (4.0 * n_authors)
                ELSE 1.0 / n_authors END::DOUBLE AS credit
    FROM auth
)
,
edges AS (
    SELECT unnest([0, 1, 2, 4, 6, 8, 12, 15, 20, 40, 80]) AS lower,
           unnest([1, 2, 4, 6, 8, 12, 15, 20, 40, 80, 100]) AS upper
    UNION ALL SELECT 100, 200 UNION ALL SELECT 200, 250 UNION ALL SELECT 250, 300
),
bins AS (
    SELECT '(' || lower || ', ' || upper || ']' AS bin, lower, upper FROM edges
    UNION ALL
    SELECT '(300, inf)', 300, NULL WHERE (SELECT max(n_authors) FROM kept) > 300
)
,
years AS (SELECT DISTINCT year FROM strata WHERE year IS NOT NULL)
SELECT y.year, b.bin, b.lower::INTEGER AS lower, b.upper::INTEGER AS upper,
       count(s.pub_key) AS n_publications
FROM years y CROSS JOIN bins b
LEFT JOIN strata s ON s.year = y.year AND s.n_authors > b.lower AND (b.upper IS NULL OR s.n_authors <= b.upper)
GROUP BY y.year, b.bin, b.lower, b.upper
