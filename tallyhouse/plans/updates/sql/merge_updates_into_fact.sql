WITH @both_facts
SELECT
    after.* EXCLUDE (sale_date, sale_month, month_label),
    CASE
        WHEN before.reference_id IS NULL THEN 'inserted'
        WHEN before IS DISTINCT FROM after THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM after
LEFT JOIN before ON before.reference_id = after.reference_id
