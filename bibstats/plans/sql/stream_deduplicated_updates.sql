-- Redelivered rows are identical copies, so one row per update_id is one distinct row.
SELECT DISTINCT * FROM record_updates
