WITH @export_layers
SELECT reference_id, column_name, found_value::DECIMAL(20, 4) AS found_value, min_value::DECIMAL(20, 4) AS min_value
FROM (
    SELECT reference_id, 'number_of_rebills' AS column_name, number_of_rebills AS found_value, 0 AS min_value FROM fact
    UNION ALL
    SELECT reference_id, 'revenue_total', revenue_total, -9999999999 FROM fact
)
WHERE found_value < min_value
