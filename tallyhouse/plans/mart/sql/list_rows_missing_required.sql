SELECT
    reference_id, country, product_name, source, sales_agent_name, order_date_kyiv, total_amount,
    concat_ws(
        ',',
        if(country <> '', NULL, 'country'),
        if(product_name <> '', NULL, 'product_name'),
        if(reference_id <> '', NULL, 'reference_id'),
        if(source <> '', NULL, 'source')
    ) AS missing_columns
FROM sales_export
WHERE missing_columns <> ''
