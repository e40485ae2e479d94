-- Every landed file with its records as lists of fields, and its verdict. Quotes must be well formed.
WITH landed AS MATERIALIZED (FROM export_files),
cut AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(regexp_replace(try(decode(content)), '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'),
            lambda line: list_transform(
                regexp_extract_all(line || ';', '((?:"[^"]*"|[^";])*);', 1),
                lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            )
        ) AS lines
    FROM landed
)
SELECT
    *,
    len(list_filter(lines, lambda line: len(line) <> 21)) AS misfits,
    CASE
        WHEN lines IS NULL THEN 'bad_encoding'
        WHEN len(lines) = 0 THEN 'empty'
        WHEN len(lines[1]) <> 21 OR NOT list_has_all(lines[1], [
            'Reference ID', 'Country', 'Product Code', 'Product Name', 'Subscription Start Date',
            'Subscription Deactivation Date', 'Subscription Duration Months', 'Order Date Kyiv', 'Return Date Kyiv',
            'Last Rebill Date Kyiv', 'Has Chargeback', 'Has Refund', 'Sales Agent Name', 'Source', 'Campaign Name',
            'Total Amount ($)', 'Discount Amount ($)', 'Number Of Rebills', 'Original Amount ($)',
            'Returned Amount ($)', 'Total Rebill Amount'
        ]) THEN 'bad_header'
        WHEN misfits > 0 THEN 'bad_record'
        ELSE 'ok'
    END AS verdict,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM cut
