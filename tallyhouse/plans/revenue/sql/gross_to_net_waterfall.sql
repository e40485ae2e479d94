WITH @export_layers
SELECT
    month_label,
    ifnull(sum(original_amount), 0) AS list_total,
    ifnull(sum(discount_amount), 0) AS discount_total,
    ifnull(sum(total_amount), 0) - list_total + discount_total AS unexplained,
    ifnull(sum(total_amount), 0) AS charged_total,
    sum(revenue_rebills_only) AS rebill_total,
    ifnull(sum(returned_amount), 0) AS returned_total,
    sum(revenue_total) AS revenue_total,
    sum(if(has_chargeback, revenue_total, 0)) AS disputed_revenue
FROM sales
GROUP BY month_label
