SELECT *, order_ts_kyiv IS NULL AS malformed
FROM (
    SELECT reference_id, raw_text, (@month_translated) AS translated, (@month_name_value) AS order_ts_kyiv
    FROM (@date_cells)
    WHERE column_name = 'order_date_kyiv' AND (@names_month)
)
