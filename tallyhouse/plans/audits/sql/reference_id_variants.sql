WITH @export_layers
SELECT
    reference_id,
    ltrim(trim(reference_id, ' '), '0') AS plain_id,
    count(*) OVER (PARTITION BY plain_id) AS variants,
    first_value(reference_id) OVER (PARTITION BY plain_id ORDER BY staged_rows DESC, reference_id) AS main_reference_id,
    staged_rows,
    revenue_total
FROM fact
JOIN (SELECT reference_id, count(*) AS staged_rows FROM staged GROUP BY ALL) USING (reference_id)
WHERE plain_id <> ''
QUALIFY variants > 1
