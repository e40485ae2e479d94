WITH @export_layers,
fractions AS (
    SELECT
        sales_agent_name,
        (sum(discount_amount::DECIMAL(24, 4) * staged_rows::INT) * 10000)::HUGEINT AS units,
        sum(staged_rows) AS votes,
        (SELECT (sum(discount_amount) * 10000)::HUGEINT FROM fact) AS all_units,
        (SELECT count(discount_amount) FROM fact) AS all_votes
    FROM credited
    WHERE discount_amount IS NOT NULL
    GROUP BY sales_agent_name
)
SELECT
    sales_agent_name,
    units / (votes * 10000) AS avg_discount,
    all_units / (all_votes * 10000) AS global_avg_discount,
    avg_discount - global_avg_discount AS diff_vs_global
FROM fractions
WHERE units * all_votes > all_units * votes
ORDER BY diff_vs_global DESC, sales_agent_name
