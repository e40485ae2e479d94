SELECT
    'revenue_mom' AS report,
    row_number() OVER (ORDER BY month_kyiv) AS record_no,
    month_kyiv::VARCHAR AS label,
    revenue_total::DOUBLE AS headline,
    (prev_rev IS NULL)::INT + (mom_growth_pct IS NULL)::INT AS empty_fields
FROM (@revenue_mom)
UNION ALL
SELECT
    'agent_kpis',
    row_number() OVER (ORDER BY revenue_rank, sales_agent_name),
    sales_agent_name,
    total_revenue::DOUBLE,
    (avg_discount_per_sale IS NULL)::INT
FROM (@agent_kpis)
UNION ALL
SELECT
    'high_discount_agents',
    row_number() OVER (ORDER BY diff_vs_global DESC, sales_agent_name),
    sales_agent_name,
    diff_vs_global,
    0
FROM (@high_discount_agents)
