WITH @export_layers
SELECT count(*) AS total_rows, if(count(*) > 0, count(order_ts_kyiv), NULL) AS nonnull_order_ts FROM staged
