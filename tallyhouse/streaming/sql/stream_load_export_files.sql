WITH raw AS (
    FROM (@load_export_files)
    WHERE file_id IN (SELECT min(file_id) FROM export_files GROUP BY content)
),
@layers
FROM staged
