-- The time of the trimmed text t, which begins like a month.
list_transform(
    [regexp_extract(
        (@month_translated),
        '^(\d\d) (\d\d?), (\d{4})(?:, (\d\d?):(\d\d)(?::(\d\d))?(?: ?([ap])m)?)?$',
        ['mon', 'dd', 'yyyy', 'hh', 'mi', 'ss', 'half']
    )],
    lambda w: list_transform(
        [[
            try_cast(w.yyyy AS INT), try_cast(w.mon AS INT), try_cast(w.dd AS INT),
            CASE
                WHEN w.hh = '' THEN 0
                WHEN try_cast(w.hh AS INT) BETWEEN 1 AND 12 THEN try_cast(w.hh AS INT) % 12 + if(w.half = 'p', 12, 0)
            END,
            ('0' || w.mi)::INT, ('0' || w.ss)::INT
        ]],
        lambda f: (@time_of_fields)
    )[1]
)[1]
