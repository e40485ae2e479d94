-- The amount in the text t.
try_cast(
    regexp_extract(translate(t, '$, ', ''), '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1)
    AS DECIMAL(18, 4)
)
