WITH @export_layers,
shares AS (
    SELECT
        sales_agent_name,
        revenue_total,
        (revenue_total * 10000)::HUGEINT AS units,
        count(*) OVER (PARTITION BY reference_id) AS k,
        sales_agent_name = min(sales_agent_name) OVER (PARTITION BY reference_id) AS is_first
    FROM credited
)
SELECT
    sales_agent_name,
    count(*) AS sales_count,
    count(*) FILTER (k > 1) AS shared_sales,
    sum(revenue_total) AS full_revenue,
    sum(units // k + if(is_first, units - units // k * k, 0))::DECIMAL(30, 0) * 0.0001 AS split_revenue
FROM shares
GROUP BY ALL
