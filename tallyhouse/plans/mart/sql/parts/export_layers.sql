raw AS (FROM sales_export),
@layers
