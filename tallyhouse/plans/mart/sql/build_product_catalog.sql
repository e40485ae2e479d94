WITH @export_layers,
names AS (
    SELECT DISTINCT ON (product_code) product_code, product_name AS usual_name
    FROM fact
    WHERE product_name <> 'N/A'
    GROUP BY product_code, product_name
    ORDER BY product_code, count(*) DESC, product_name
),
prices AS (
    SELECT DISTINCT ON (product_code) product_code, original_amount AS usual_price
    FROM fact
    WHERE original_amount > 0
    GROUP BY product_code, original_amount
    ORDER BY product_code, count(*) DESC, original_amount
)
SELECT
    product_code,
    any_value(usual_name) AS product_name,
    any_value(usual_price) AS list_price,
    count(*) AS sales_count,
    count(*) FILTER (fact.product_name = 'N/A') AS unnamed_sales,
    count(*) FILTER (fact.product_name NOT IN ('N/A', usual_name)) AS misnamed_sales
FROM fact
LEFT JOIN names USING (product_code)
LEFT JOIN prices USING (product_code)
WHERE product_code <> 'N/A'
GROUP BY product_code
