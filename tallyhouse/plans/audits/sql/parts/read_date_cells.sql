-- Every date cell with its shape, month names included, and the time that staging gives it.
SELECT
    column_name,
    t,
    if((@names_month), 'month_name', (@date_shape)) AS shape,
    if(column_name = 'order_date_kyiv' AND (@names_month), (@month_name_value), (@date_value)) AS ts
FROM (@date_cells)
