WITH base AS (
    SELECT * FROM (
        SELECT *,
               row_number() OVER (PARTITION BY pub_key
                                  ORDER BY mdate DESC NULLS LAST, title ASC NULLS LAST,
                                           coalesce(len(authors), 0) DESC,
                                       pub_type NULLS FIRST, publtype NULLS FIRST, authors NULLS FIRST, editors NULLS FIRST,
                                       years NULLS FIRST, months NULLS FIRST, journals NULLS FIRST, booktitles NULLS FIRST,
                                       pages NULLS FIRST, volume NULLS FIRST, ee NULLS FIRST, crossref NULLS FIRST,
                                       publisher NULLS FIRST, school NULLS FIRST) AS rn
        FROM (SELECT DISTINCT * FROM publications)
    ) WHERE rn = 1
),
changes AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pub_key ORDER BY changed_at DESC, update_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM record_updates)
    ) WHERE rn = 1
),
merged AS (
    SELECT coalesce(c.pub_key, b.pub_key) AS pub_key,
           CASE WHEN c.pub_key IS NOT NULL THEN c.pub_type ELSE b.pub_type END AS pub_type,
           CASE WHEN c.pub_key IS NOT NULL THEN c.mdate ELSE b.mdate END AS mdate,
           CASE WHEN c.pub_key IS NOT NULL THEN c.title ELSE b.title END AS title,
           CASE WHEN c.pub_key IS NOT NULL THEN c.authors ELSE b.authors END AS authors,
           CASE WHEN c.pub_key IS NOT NULL THEN c.editors ELSE b.editors END AS editors,
           CASE WHEN c.pub_key IS NOT NULL THEN c.years ELSE b.years END AS years,
           CASE WHEN c.pub_key IS NOT NULL THEN c.journals ELSE b.journals END AS journals,
           CASE WHEN c.pub_key IS NOT NULL THEN c.booktitles ELSE b.booktitles END AS booktitles,
           CASE WHEN c.pub_key IS NOT NULL THEN 'feed' ELSE 'base' END AS source,
           c.update_id
    FROM base b FULL OUTER JOIN changes c ON b.pub_key = c.pub_key
    WHERE coalesce(c.op, 'upsert') <> 'delete'
)
SELECT * FROM merged
