-- The keyed log table: one row per log_id, every column as delivered.
SELECT DISTINCT ON (log_id) * FROM adlog
