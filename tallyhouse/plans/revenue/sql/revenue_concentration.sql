WITH @export_layers,
placed AS (
    SELECT
        revenue_total AS revenue,
        ((row_number() OVER (ORDER BY revenue_total DESC, reference_id) - 1) * 100
            // count(*) OVER () + 1)::INT AS percentile_no
    FROM fact
)
SELECT
    percentile_no,
    count(*) AS sales_count,
    min(revenue) AS min_revenue,
    max(revenue) AS max_revenue,
    sum(revenue) AS revenue_total,
    sum(sum(greatest(revenue, 0))) OVER (ORDER BY percentile_no)
        / (SELECT sum(revenue) FROM placed WHERE revenue > 0) AS cumulative_share
FROM placed
GROUP BY percentile_no
