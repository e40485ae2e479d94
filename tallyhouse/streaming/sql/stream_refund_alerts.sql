WITH flagged AS (
    SELECT
        reference_id,
        sent_at,
        sale.sales_agent_list,
        sale.product_name,
        sale.revenue_total,
        line.has_refund AND sale.has_refund IS NOT true AS refund,
        line.has_chargeback AND sale.has_chargeback IS NOT true AS chargeback
    FROM (@staged_lines) AS line
    JOIN (@build_sales_fact) AS sale USING (reference_id)
)
SELECT reference_id, alert_type, min(sent_at) AS first_sent_at, sales_agent_list, product_name, revenue_total
FROM flagged UNPIVOT (raised FOR alert_type IN (refund, chargeback))
WHERE raised
GROUP BY ALL
