WITH counts AS (
    SELECT
        count(*) FILTER (WHERE pub_type IS NULL OR pub_type NOT IN ('article', 'inproceedings', 'proceedings',
                         'book', 'incollection', 'phdthesis', 'mastersthesis')) AS unknown_pub_type,
        count(*) FILTER (WHERE pub_type IN ('article', 'inproceedings', 'proceedings', 'book', 'incollection',
                                            'phdthesis', 'mastersthesis')
                           AND len(coalesce(CASE WHEN pub_type IN ('book', 'proceedings') THEN editors
                                                 ELSE authors END, []::VARCHAR[])) = 0) AS no_contributors,
        count(*) FILTER (WHERE years IS NULL OR len(years) = 0) AS missing_year,
        count(*) FILTER (WHERE coalesce(len(list_filter(years, lambda y: NOT regexp_full_match(y, '[0-9]{4}'))) > 0,
                                        false)) AS bad_year,
        count(*) FILTER (WHERE coalesce(len(list_filter(authors, lambda a: regexp_matches(a, '^[\x00-\x20]|[\x00-\x20]$'))) > 0, false)
                            OR coalesce(len(list_filter(editors, lambda a: regexp_matches(a, '^[\x00-\x20]|[\x00-\x20]$'))) > 0, false))
            AS padded_name,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM publications)) AS repeated_row,
        count(*) - count(DISTINCT pub_key) AS repeated_key
    FROM publications
)
SELECT 'unknown_pub_type' AS rule, unknown_pub_type::BIGINT AS n_rows FROM counts
UNION ALL SELECT 'no_contributors', no_contributors FROM counts
UNION ALL SELECT 'missing_year', missing_year FROM counts
UNION ALL SELECT 'bad_year', bad_year FROM counts
UNION ALL SELECT 'padded_name', padded_name FROM counts
UNION ALL SELECT 'repeated_row', repeated_row FROM counts
UNION ALL SELECT 'repeated_key', repeated_key FROM counts
