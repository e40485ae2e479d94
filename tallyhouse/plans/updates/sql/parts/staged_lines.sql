-- Every delivered line with an id, typed, once.
WITH @update_layers
SELECT DISTINCT written.delivery_id, written.line_no, written.sent_at, * EXCLUDE (written, bad_columns)
FROM typed
WHERE reference_id <> ''
