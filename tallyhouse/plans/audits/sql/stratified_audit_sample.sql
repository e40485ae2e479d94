WITH @export_layers
SELECT
    reference_id,
    source,
    month_label,
    sales_agent_list,
    revenue_total,
    count(*) OVER (PARTITION BY source, month_label) AS stratum_sales,
    greatest(stratum_sales / 20, 1) AS weight
FROM sales
QUALIFY row_number() OVER (PARTITION BY source, month_label ORDER BY sha256(reference_id)) <= 20
