SELECT
    column_name,
    translate(regexp_replace(t, '\pL+', 'a', 'g'), '012345678', '999999999') AS pattern,
    count(*) AS cells,
    min(t) AS example
FROM (@read_date_cells)
WHERE t <> '' AND ts IS NULL
GROUP BY ALL
