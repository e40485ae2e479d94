-- The leaderboard of credited.
SELECT
    sales_agent_name,
    count(reference_id) AS sales_count,
    sum(revenue_total) AS total_revenue,
    total_revenue / sales_count AS avg_revenue_per_sale,
    sum(discount_amount) / count(discount_amount) AS avg_discount_per_sale,
    rank() OVER (ORDER BY -sum(revenue_total)) AS revenue_rank
FROM credited
GROUP BY sales_agent_name
ORDER BY revenue_rank, sales_agent_name
