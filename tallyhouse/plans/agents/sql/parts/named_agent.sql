(sales_agent_name NOT IN ('N/A', 'null') AND trim(sales_agent_name, ' ') <> '')
