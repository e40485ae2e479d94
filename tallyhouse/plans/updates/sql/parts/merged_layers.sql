raw AS (FROM sales_export UNION ALL BY NAME FROM export_updates),
@layers
