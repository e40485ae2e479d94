WITH @export_layers,
unkeyed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, order_ts_kyiv, product_code, country, total_amount, sales_agent_name
    FROM typed
    WHERE ifnull(reference_id, '') = ''
)
SELECT * EXCLUDE (row_no)
FROM (
    SELECT
        unkeyed.*,
        count(DISTINCT reference_id) AS candidate_count,
        CASE WHEN min(reference_id) = max(reference_id) THEN min(reference_id) END AS matched_reference_id
    FROM unkeyed
    LEFT JOIN (FROM staged WHERE trim(reference_id, '0 ') <> '') AS keyed
        ON keyed.product_code = unkeyed.product_code
        AND keyed.country = unkeyed.country
        AND keyed.total_amount = unkeyed.total_amount
        AND date_trunc('minute', keyed.order_ts_kyiv) = date_trunc('minute', unkeyed.order_ts_kyiv)
    GROUP BY ALL
)
