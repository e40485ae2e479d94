SELECT order_date_kyiv FROM sales_export WHERE order_date_kyiv <> '' GROUP BY ALL ORDER BY ALL LIMIT 20
