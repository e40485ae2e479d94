WITH cells AS (
    SELECT column_name, cell, nullif(cell, '') AS filled, count(*) OVER (PARTITION BY column_name, cell) AS equals
    FROM sales_export UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(equals) AS total_rows,
    count(equals) - count(cell) AS null_cells,
    count(cell) - count(filled) AS empty_cells,
    count(*) FILTER (cell <> trim(cell, ' ')) AS padded_cells,
    count(DISTINCT filled) AS distinct_values,
    max(length(filled))::INT AS max_length,
    first(filled ORDER BY equals DESC, filled) FILTER (filled IS NOT NULL) AS top_value,
    max(equals) FILTER (filled IS NOT NULL) AS top_count
FROM (SELECT column_name FROM (DESCRIBE sales_export))
LEFT JOIN cells USING (column_name)
GROUP BY column_name
