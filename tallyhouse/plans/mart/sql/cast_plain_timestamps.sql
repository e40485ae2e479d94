SELECT
    reference_id,
    list_transform(
        [regexp_extract(
            COLUMNS('date'),
            '^[[:space:]]*(\d{4}-\d\d-\d\d)'
                || '(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?'
                || '(?:Z|[+-]\d\d(?::?\d\d)?)?)?[[:space:]]*$',
            ['ymd', 'hm', 'secs']
        )],
        lambda w: CASE WHEN w.ymd >= '0001' THEN
            try_cast(w.ymd || ' ' || if(w.hm = '', '00:00', w.hm) || if(w.secs = '', ':00', w.secs) AS TIMESTAMP)
        END
    )[1]
FROM sales_export
