WITH @export_layers
SELECT *, (refund_rate - company_rate) / nullif(sqrt(company_rate * (1 - company_rate) / sales_count), 0) AS z_score
FROM (
    SELECT
        sales_agent_name,
        count(*) AS sales_count,
        count(*) FILTER (has_refund) AS refunds,
        count(*) FILTER (has_chargeback) AS chargebacks,
        ifnull(sum(returned_amount), 0) AS returned_total,
        refunds / sales_count AS refund_rate,
        (SELECT count(*) FILTER (has_refund) / count(*) FROM fact) AS company_rate
    FROM credited
    GROUP BY sales_agent_name
)
