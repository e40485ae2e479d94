SELECT *, ts_kyiv IS NULL AND shape NOT IN ('blank', 'unknown') AS malformed
FROM (
    SELECT * EXCLUDE (t), (@date_shape) AS shape, (@date_value) AS ts_kyiv
    FROM (@date_cells)
    WHERE raw_text IS NOT NULL
)
