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
names AS (
    SELECT DISTINCT row_id, norm FROM (
        SELECT row_number() OVER () AS row_id, contributors FROM kept
    ) r, LATERAL (
        SELECT regexp_replace(lower(unnest(r.contributors)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS norm
    )
),
pairs AS (
    SELECT a.norm AS author_a, b.norm AS author_b, a.row_id
    FROM names a JOIN names b ON a.row_id = b.row_id AND a.norm < b.norm
),
cc AS (
    SELECT n.norm AS author, count(DISTINCT p.other) AS n_coauthors
    FROM (SELECT DISTINCT norm FROM names) n
    LEFT JOIN (SELECT author_a AS norm, author_b AS other FROM pairs
               UNION ALL SELECT author_b, author_a FROM pairs) p ON p.norm = n.norm
    GROUP BY n.norm
)
SELECT p.author, n_authorships, score, min_size, max_size, mean_size, median_size, coalesce(cc.n_coauthors, 0) AS n_coauthors FROM (
    SELECT norm AS author, count(*) AS n_authorships, sum(credit) AS score, min(n_authors)::INTEGER AS min_size, max(n_authors)::INTEGER AS max_size, avg(n_authors)::DOUBLE AS mean_size, median(n_authors)::DOUBLE AS median_size FROM credited GROUP BY norm
) p LEFT JOIN cc USING (author)
