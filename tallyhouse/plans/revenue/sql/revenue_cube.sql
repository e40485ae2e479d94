WITH @export_layers
SELECT
    grouping(country, source, product_name)::INT AS rollup_level,
    ifnull(country, 'ALL') AS country,
    ifnull(source, 'ALL') AS source,
    ifnull(product_name, 'ALL') AS product_name,
    count(reference_id) AS sales_count,
    sum(revenue_total) AS revenue_total,
    ifnull(sum(discount_amount), 0) AS discount_total,
    count(DISTINCT sales_agent_name) AS agent_count
FROM (FROM fact UNION ALL BY NAME SELECT country, source, product_name, sales_agent_name FROM credited)
GROUP BY CUBE (country, source, product_name)
HAVING sales_count > 0
