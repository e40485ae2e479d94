WITH sides AS MATERIALIZED (FROM (@stage_sales) UNION ALL BY NAME FROM (@staged_lines))
SELECT *, sum(abs(export_share - update_share)) OVER (PARTITION BY column_name) / 2 AS column_distance
FROM (
    SELECT
        column_name,
        label,
        count(*) - count(line_no) AS export_rows,
        count(line_no) AS update_rows,
        export_rows / (SELECT nullif(count(*) - count(line_no), 0) FROM sides) AS export_share,
        update_rows / (SELECT nullif(count(line_no), 0) FROM sides) AS update_share
    FROM sides UNPIVOT (label FOR column_name IN (country, product_code, source, campaign_name))
    GROUP BY column_name, label
)
