WITH @export_layers
SELECT
    product_code,
    CASE
        WHEN ifnull(original_amount, 0) <= 0 OR discount NOT BETWEEN 0 AND original_amount THEN 'unknown'
        WHEN discount = 0 THEN 'none'
        WHEN discount * 10 <= original_amount THEN 'up_to_10'
        WHEN discount * 4 <= original_amount THEN 'up_to_25'
        WHEN discount * 2 <= original_amount THEN 'up_to_50'
        ELSE 'over_50'
    END AS discount_band,
    count(*) AS sales_count,
    sum(revenue_total) AS revenue_total,
    avg(revenue_total) AS avg_revenue,
    avg(number_of_rebills) AS avg_rebills,
    count(*) FILTER (has_refund) / count(*) AS refund_rate
FROM (SELECT *, ifnull(discount_amount, 0)::DECIMAL(24, 4) AS discount FROM fact)
GROUP BY ALL
