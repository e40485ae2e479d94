WITH resolved AS MATERIALIZED (@resolve_agent_names),
raw AS (
    SELECT sales_export.* REPLACE (ifnull(canonical_name, sales_export.sales_agent_name) AS sales_agent_name)
    FROM sales_export
    LEFT JOIN resolved ON resolved.sales_agent_name = sales_export.sales_agent_name
),
@layers
@leaderboard
