SELECT column_name, shape, count(*) AS cells, count(ts) AS parsed_cells, min(ts) AS earliest_ts, max(ts) AS latest_ts
FROM (@read_date_cells)
GROUP BY ALL
