WITH @export_layers,
usual AS (
    SELECT
        product_code,
        (sum(discount_amount) * 10000)::HUGEINT AS units,
        count(*) AS n,
        (sign(units) * ((2 * abs(units) + n) // (2 * n)))::DECIMAL(20, 0) * 0.0001 AS usual_discount
    FROM fact
    WHERE discount_amount IS NOT NULL
    GROUP BY product_code
)
SELECT
    sales_agent_name,
    count(*) AS sales_count,
    sum(discount_amount) AS discount_total,
    sum(usual_discount) AS expected_total,
    discount_total - expected_total AS excess_total,
    excess_total / sales_count AS excess_per_sale
FROM credited
JOIN usual USING (product_code)
WHERE discount_amount IS NOT NULL
GROUP BY sales_agent_name
