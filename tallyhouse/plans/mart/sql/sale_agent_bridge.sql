WITH @export_layers
SELECT reference_id, sales_agent_name FROM credited
