WITH @export_layers
SELECT reference_id, product_name, product_code, country, campaign_name, source, sales_agent_name FROM typed
