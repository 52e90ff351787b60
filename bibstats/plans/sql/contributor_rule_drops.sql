SELECT pub_type, len(other) > 0 AS has_other_names, count(*) AS n_rows
FROM (
    SELECT pub_type,
           list_filter(coalesce(CASE WHEN pub_type IN ('book', 'proceedings') THEN editors ELSE authors END, []::VARCHAR[]), lambda x: x IS NOT NULL) AS used,
           list_filter(coalesce(CASE WHEN pub_type IN ('book', 'proceedings') THEN authors ELSE editors END, []::VARCHAR[]), lambda x: x IS NOT NULL) AS other
    FROM publications
    WHERE pub_type IN ('article', 'inproceedings', 'proceedings', 'book', 'incollection', 'phdthesis', 'mastersthesis')
)
WHERE len(used) = 0
GROUP BY pub_type, len(other) > 0
