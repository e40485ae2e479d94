WITH @export_layers,
seats AS (
    SELECT reference_id, sales_agent_name AS agent, revenue_total,
        count(*) OVER (PARTITION BY sales_agent_name) AS workload
    FROM credited
    WHERE @named_agent AND trim(reference_id, '0 ') <> ''
)
SELECT
    a.agent AS agent_a,
    b.agent AS agent_b,
    count(*) AS shared_sales,
    sum(a.revenue_total) AS shared_revenue,
    count(*) / (min(a.workload + b.workload) - count(*)) AS overlap
FROM seats AS a
JOIN seats AS b ON a.reference_id = b.reference_id AND a.agent < b.agent
GROUP BY ALL
