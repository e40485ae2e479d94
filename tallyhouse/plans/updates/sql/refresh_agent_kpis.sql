SELECT
    after.*,
    before.total_revenue AS old_revenue,
    before.revenue_rank AS old_rank,
    before.revenue_rank - after.revenue_rank AS rank_gain
FROM (WITH @merged_layers @leaderboard) AS after
LEFT JOIN (@agent_kpis) AS before USING (sales_agent_name)
