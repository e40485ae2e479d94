@export_layers,
subscriptions AS (
    SELECT *, subscription_start_ts_kyiv::DATE AS starts, subscription_end_ts_kyiv::DATE AS ends,
        max(starts) OVER () AS horizon
    FROM fact
    WHERE starts <= ifnull(ends, starts)
)
