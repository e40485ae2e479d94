WITH @export_layers
SELECT column_name, label, count(*) AS failures
FROM fact UNPIVOT (label FOR column_name IN (source, country, product_code, product_name, campaign_name)) AS used
WHERE column_name IN (SELECT column_name FROM accepted_labels)
    AND NOT EXISTS (FROM accepted_labels AS listed
        WHERE listed.column_name = used.column_name AND accepted_label = label)
GROUP BY ALL
