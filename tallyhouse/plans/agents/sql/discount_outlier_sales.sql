WITH @export_layers,
quartiles AS (
    SELECT product_code, sorted[(len(sorted) + 3) // 4] AS q1, sorted[(3 * len(sorted) + 3) // 4] AS q3
    FROM (
        SELECT product_code, list_sort(list(discount_amount)) AS sorted
        FROM fact
        WHERE discount_amount IS NOT NULL
        GROUP BY ALL
    )
)
SELECT reference_id, product_code, sales_agent_list, discount_amount, q1, q3,
    q3 + 3 * (q3::DECIMAL(20, 4) - q1) AS upper_fence
FROM fact
JOIN quartiles USING (product_code)
WHERE discount_amount > upper_fence
