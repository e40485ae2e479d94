WITH raw AS MATERIALIZED (@load_export_files),
@layers
SELECT
    *,
    (SELECT count(*) FROM raw) AS raw_rows,
    (SELECT count(*) FROM staged) AS staged_rows,
    (SELECT count(*) FROM fact) AS fact_rows,
    (SELECT ifnull(sum(revenue_total), 0) FROM fact) AS revenue_total
FROM (@fact_checks)
