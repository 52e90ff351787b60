WITH rows AS (
    SELECT false AS is_change, NULL::TIMESTAMPTZ AS changed_at, pub_type, authors, editors FROM publications
    UNION ALL
    SELECT true, changed_at, pub_type, authors, editors FROM record_updates WHERE op = 'upsert'
),
kept AS (
    SELECT row_number() OVER () AS row_id, is_change, changed_at,
           CASE WHEN pub_type IN ('book', 'proceedings') THEN editors ELSE authors END AS contributors
    FROM rows
    WHERE pub_type IN ('article', 'inproceedings', 'proceedings', 'book', 'incollection', 'phdthesis', 'mastersthesis')
),
names AS (
    SELECT DISTINCT row_id, is_change, changed_at,
           regexp_replace(lower(unnest(contributors)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS author
    FROM kept
),
pairs AS (
    SELECT a.author AS author_a, b.author AS author_b, a.is_change, a.changed_at
    FROM names a JOIN names b ON a.row_id = b.row_id AND a.author < b.author
    WHERE a.author <> ''
)
SELECT author_a, author_b, min(changed_at) AS first_at
FROM pairs
GROUP BY author_a, author_b
HAVING bool_and(is_change)
