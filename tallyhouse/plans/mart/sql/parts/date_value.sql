-- The Kyiv time of the trimmed date text t, put together from the numbers in it.
list_transform(
    [{
        shape: (@date_shape),
        n: try_cast(regexp_extract_all(regexp_replace(t, '(:\d\d)[+-].*', '\1'), '\d+') AS INT[]) || [0, 0, 0],
        zone: try_cast(regexp_extract_all(regexp_extract(t, ':\d\d[+-](.*)', 1), '\d+') AS INT[]) || [0, 0]
    }],
    lambda w: list_transform(
        [CASE
            WHEN w.shape IN ('iso', 'zulu', 'offset') THEN w.n
            WHEN w.shape = 'dotted' THEN [w.n[3], w.n[2], w.n[1]] || w.n[4:6]
            WHEN w.shape = 'us_date' THEN [w.n[3], w.n[1], w.n[2], 0, 0, 0]
            WHEN w.shape = 'us_time' AND w.n[4] BETWEEN 1 AND 12
                THEN [w.n[3], w.n[1], w.n[2], w.n[4] % 12 + if(t LIKE '%PM', 12, 0)] || w.n[5:6]
        END],
        lambda f: CASE
            WHEN w.shape <> 'offset' THEN (@time_of_fields)
            WHEN w.zone[1] < 16 AND w.zone[2] < 60 THEN timezone('Europe/Kyiv', timezone('UTC',
                (@time_of_fields) + to_minutes(if(t LIKE '%+%', -1, 1) * (w.zone[1] * 60 + w.zone[2]))
            ))
        END
    )[1]
)[1]
