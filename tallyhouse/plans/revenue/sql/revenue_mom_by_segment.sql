WITH @export_layers,
monthly AS (
    SELECT dimension, segment, sale_month, sum(revenue_total) AS revenue_total
    FROM sales UNPIVOT (segment FOR dimension IN (product_name, country, source, campaign_name))
    WHERE sale_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    lag(revenue_total) OVER (PARTITION BY dimension, segment ORDER BY sale_month) AS prev_rev,
    100 * (revenue_total - prev_rev) / nullif(prev_rev, 0) AS mom_growth_pct
FROM monthly
