WITH @both_facts,
cells AS (
    FROM (
        SELECT COLUMNS(* EXCLUDE (sale_date, sale_month, month_label))::VARCHAR FROM (FROM before UNION ALL FROM after)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (reference_id))))
),
differing AS (
    SELECT reference_id, string_agg(column_name, ',' ORDER BY column_name) AS changed_columns
    FROM (SELECT reference_id, column_name FROM (SELECT DISTINCT * FROM cells) GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ALL
)
SELECT
    reference_id,
    if(before.revenue_total IS NULL, 'insert', 'update') AS change_type,
    changed_columns,
    before.revenue_total AS old_revenue,
    after.revenue_total AS new_revenue,
    after.revenue_total - ifnull(before.revenue_total, 0) AS revenue_change
FROM after
LEFT JOIN before USING (reference_id)
LEFT JOIN differing USING (reference_id)
WHERE change_type = 'insert' OR changed_columns IS NOT NULL
