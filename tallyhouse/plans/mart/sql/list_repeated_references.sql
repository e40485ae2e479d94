SELECT
    reference_id,
    count(*) AS row_count,
    count(DISTINCT sales_export) AS distinct_rows,
    row_count - distinct_rows AS exact_repeats
FROM sales_export
WHERE reference_id <> ''
GROUP BY reference_id
HAVING row_count > 1
