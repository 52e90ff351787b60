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
dated AS (
    SELECT row_number() OVER () AS row_id, contributors, regexp_replace(lower(years[1]), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year FROM kept
),
names AS (
    SELECT DISTINCT row_id, year::INT AS year, regexp_replace(lower(unnest(contributors)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS author
    FROM dated WHERE regexp_full_match(year, '[0-9]{4}')
),
links AS (
    SELECT DISTINCT a.author, a.year, b.author AS other
    FROM names a JOIN names b ON a.row_id = b.row_id AND a.author <> b.author
),
years AS (
    SELECT author, year, other, true AS now, false AS before FROM links
    UNION ALL SELECT author, year + 1, other, false, true FROM links
),
moves AS (
    SELECT author, year, other, bool_or(now) AS now, bool_or(before) AS before FROM years GROUP BY ALL
)
SELECT author, year, count(*) FILTER (now) AS n_coauthors,
       count(*) FILTER (now AND NOT before) AS n_new, count(*) FILTER (before AND NOT now) AS n_lost
FROM moves WHERE year <= (SELECT max(year) FROM links)
GROUP BY author, year
