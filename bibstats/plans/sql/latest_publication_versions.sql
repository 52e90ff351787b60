WITH versions AS (
    SELECT *,
           row_number() OVER (PARTITION BY pub_key
                              ORDER BY mdate DESC NULLS LAST, title ASC NULLS LAST,
                                       coalesce(len(authors), 0) DESC,
                                       pub_type NULLS FIRST, publtype NULLS FIRST, authors NULLS FIRST, editors NULLS FIRST,
                                       years NULLS FIRST, months NULLS FIRST, journals NULLS FIRST, booktitles NULLS FIRST,
                                       pages NULLS FIRST, volume NULLS FIRST, ee NULLS FIRST, crossref NULLS FIRST,
                                       publisher NULLS FIRST, school NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY pub_key) AS n_versions
    FROM (SELECT DISTINCT * FROM publications)
)
SELECT pub_key, pub_type, mdate, publtype, title, authors, editors, years, months, journals, booktitles,
       pages, volume, ee, crossref, publisher, school, n_versions
FROM versions
WHERE rn = 1
