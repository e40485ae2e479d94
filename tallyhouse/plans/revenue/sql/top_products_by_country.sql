WITH @export_layers,
products AS (
    SELECT country, year(sale_date)::INT AS sale_year, product_name, count(*) AS sales_count,
        sum(revenue_total) AS revenue_total
    FROM sales
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.*,
    1 + count(*) FILTER (rival.revenue_total > own.revenue_total) AS revenue_rank,
    min(own.revenue_total) / nullif(sum(rival.revenue_total), 0) AS revenue_share
FROM products AS own
JOIN products AS rival USING (country, sale_year)
GROUP BY ALL
HAVING revenue_rank <= 3
