-- The count in the text t.
try_cast(regexp_extract(t, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT)
