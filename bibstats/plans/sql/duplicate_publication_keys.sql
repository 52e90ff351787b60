WITH per_key AS (
    SELECT pub_key, count(*) AS n_rows, min(mdate) AS min_mdate, max(mdate) AS max_mdate
    FROM publications
    GROUP BY pub_key
    HAVING count(*) >= 2
),
versions AS (
    SELECT pub_key, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM publications) GROUP BY pub_key
)
SELECT k.pub_key, k.n_rows, v.n_distinct, k.min_mdate, k.max_mdate
FROM per_key k JOIN versions v USING (pub_key)
