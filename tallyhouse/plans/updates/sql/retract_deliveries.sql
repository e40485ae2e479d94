WITH incomplete AS MATERIALIZED (SELECT delivery_id FROM (@audit_deliveries) WHERE missing_lines > 0),
before AS MATERIALIZED (WITH @merged_layers FROM fact),
after AS MATERIALIZED (
    WITH raw AS (FROM sales_export UNION ALL BY NAME FROM export_updates ANTI JOIN incomplete USING (delivery_id)),
    @layers
    FROM fact
)
SELECT
    after.* REPLACE (before.reference_id AS reference_id),
    CASE
        WHEN after.reference_id IS NULL THEN 'deleted'
        WHEN before IS DISTINCT FROM after THEN 'reverted'
        ELSE 'unchanged'
    END AS retract_action,
    before.revenue_total AS old_revenue
FROM before
LEFT JOIN after ON before.reference_id = after.reference_id
