WITH current_records AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY pub_key ORDER BY changed_at DESC, update_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM record_updates)
    ) WHERE rn = 1 AND op = 'upsert'
)
SELECT pub_key, update_id, changed_at, mdate, pub_type, title, authors, editors, years, journals, booktitles
FROM current_records
