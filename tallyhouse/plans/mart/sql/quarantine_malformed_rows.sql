WITH @export_layers
SELECT unnest(written), array_to_string(bad_columns, ',') AS bad_columns
FROM typed
WHERE reference_id <> '' AND len(bad_columns) > 0
