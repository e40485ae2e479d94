WITH exported AS MATERIALIZED (WITH @export_layers FROM typed),
matches AS MATERIALIZED (SELECT DISTINCT * EXCLUDE (sales_agent_name) FROM (@match_unkeyed_rows)),
variants AS MATERIALIZED (@reference_id_variants),
resolved AS MATERIALIZED (@resolve_agent_names),
repaired AS MATERIALIZED (
    SELECT
        written,
        ifnull(canonical_name, exported.sales_agent_name) AS agent,
        coalesce(main_reference_id, matched_reference_id, exported.reference_id, '') AS id,
        CASE WHEN id = '' THEN 'missing' WHEN trim(id, '0 ') = '' THEN 'placeholder' ELSE 'known' END AS id_kind,
        id_kind || if(id_kind = 'known', id, (dense_rank() OVER (ORDER BY written))::VARCHAR) AS sale
    FROM exported
    LEFT JOIN matches
        ON ifnull(exported.reference_id, '') = ''
        AND matches.order_ts_kyiv = exported.order_ts_kyiv
        AND matches.product_code = exported.product_code
        AND matches.country = exported.country
        AND matches.total_amount = exported.total_amount
    LEFT JOIN variants ON variants.reference_id = ifnull(matched_reference_id, exported.reference_id)
    LEFT JOIN resolved ON resolved.sales_agent_name = exported.sales_agent_name
    WHERE ifnull(candidate_count, 0) < 2
),
raw AS (
    SELECT * EXCLUDE (sale, agent) REPLACE (sale AS reference_id, agent AS sales_agent_name)
    FROM (SELECT sale, agent, unnest(written) FROM repaired)
),
@layers
SELECT fact.* REPLACE (if(id_kind = 'known', id, NULL) AS reference_id), id_kind, raw_rows
FROM fact
JOIN (SELECT sale, id, id_kind, count(*) AS raw_rows FROM repaired GROUP BY ALL) ON sale = fact.reference_id
