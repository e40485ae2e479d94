WITH @export_layers,
members AS (
    SELECT unnest(['raw', if(reference_id <> '', 'staged', 'no_id')]) AS layer, reference_id, total_amount FROM typed
    UNION ALL
    SELECT unnest(['fact', if(sale_date IS NULL, 'undated', 'dated')]), reference_id, total_amount FROM sales
)
SELECT
    layer,
    count(members.layer) AS row_count,
    count(DISTINCT nullif(reference_id, '')) AS distinct_ids,
    ifnull(sum(total_amount), 0) AS total_amount
FROM (SELECT unnest(['raw', 'no_id', 'staged', 'fact', 'dated', 'undated']) AS layer)
LEFT JOIN members USING (layer)
GROUP BY layer
