WITH RECURSIVE agents AS (SELECT DISTINCT sales_agent_name FROM sales_export WHERE reference_id <> '' AND @named_agent),
links AS MATERIALIZED (
    SELECT unnest([agent_a, agent_b]) AS one, unnest([agent_b, agent_a]) AS other
    FROM (@agent_shared_sales)
    WHERE shared_sales >= 2
),
reached AS (
    SELECT sales_agent_name, sales_agent_name AS member FROM agents
    UNION
    SELECT sales_agent_name, other FROM reached JOIN links ON member = one
)
SELECT
    sales_agent_name,
    min(member) AS team_name,
    count(*) AS team_size,
    (SELECT count(*) FROM links WHERE one = sales_agent_name) AS link_count
FROM reached
GROUP BY sales_agent_name
