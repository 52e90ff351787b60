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
members AS (
    SELECT DISTINCT venue, author FROM (
        SELECT coalesce(journals[1], booktitles[1]) AS venue, regexp_replace(lower(unnest(contributors)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS author FROM kept
    )
    WHERE venue IS NOT NULL AND author <> ''
),
sizes AS (SELECT venue, count(*) AS n FROM members GROUP BY venue),
pairs AS (
    SELECT a.venue AS venue_a, b.venue AS venue_b, count(*) AS n_common
    FROM members a JOIN members b ON a.author = b.author AND a.venue < b.venue
    GROUP BY ALL
)
SELECT venue_a, venue_b, n_common, n_common / (a.n + b.n - n_common) AS similarity
FROM pairs JOIN sizes a ON a.venue = venue_a JOIN sizes b ON b.venue = venue_b
