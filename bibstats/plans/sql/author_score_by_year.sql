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
SELECT author, year, sum(CASE WHEN position = list_position(contributors, author) - 1 THEN 1 ELSE 0 END) AS n_publications, sum(credit) AS score
FROM credited WHERE year IS NOT NULL GROUP BY author, year
