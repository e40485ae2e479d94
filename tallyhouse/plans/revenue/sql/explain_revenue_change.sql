WITH @export_layers,
steps AS (
    SELECT sale_month AS this_month, lag(sale_month) OVER (ORDER BY sale_month) AS earlier_month
    FROM (SELECT DISTINCT sale_month FROM sales WHERE sale_month IS NOT NULL)
    QUALIFY earlier_month IS NOT NULL
),
compared AS (
    SELECT
        this_month,
        product_code,
        count(*) FILTER (sale_month = this_month) AS sales_count,
        count(*) FILTER (sale_month = earlier_month) AS prev_sales_count,
        sum(if(sale_month = this_month, revenue_total, -revenue_total)) AS revenue_change,
        (sales_count - prev_sales_count) * (sum(revenue_total) FILTER (sale_month = earlier_month) * 10000)::HUGEINT
            AS units
    FROM steps
    JOIN sales ON sale_month BETWEEN earlier_month AND this_month
    GROUP BY this_month, product_code
)
SELECT
    this_month AS sale_month,
    * EXCLUDE (this_month, units),
    ifnull(
        (sign(units) * ((2 * abs(units) + prev_sales_count) // (2 * prev_sales_count)))::DECIMAL(30, 0) * 0.0001,
        revenue_change
    ) AS volume_effect,
    revenue_change - volume_effect AS value_effect
FROM compared
