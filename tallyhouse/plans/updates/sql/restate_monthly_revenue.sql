WITH @both_facts,
entries AS (
    SELECT before.month_label, before.revenue_total AS was, before.month_label <> after.month_label AS moved
    FROM before
    JOIN after USING (reference_id)
    UNION ALL BY NAME
    SELECT month_label, revenue_total AS becomes FROM after
)
SELECT
    month_label,
    count(was) AS old_sales,
    count(becomes) AS new_sales,
    ifnull(sum(was), 0) AS old_revenue,
    ifnull(sum(becomes), 0) AS new_revenue,
    new_revenue - old_revenue AS revenue_change,
    count(*) FILTER (moved) AS moved_out
FROM entries
GROUP BY month_label
HAVING old_sales <> new_sales OR revenue_change <> 0
