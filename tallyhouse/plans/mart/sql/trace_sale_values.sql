WITH raw AS MATERIALIZED (@numbered_records),
@layers,
chosen AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (sales_agent_list))::VARCHAR FROM consolidated)
    ON COLUMNS(* EXCLUDE (reference_id)) INTO NAME column_name VALUE shown
),
offered AS (
    UNPIVOT (SELECT written.file_id, written.record_no, COLUMNS(* EXCLUDE (written, bad_columns))::VARCHAR FROM typed)
    ON COLUMNS(* EXCLUDE (file_id, record_no, reference_id)) INTO NAME column_name VALUE shown
),
texts AS (
    UNPIVOT (
        SELECT * RENAME (
            subscription_start_date AS subscription_start_ts_kyiv,
            subscription_deactivation_date AS subscription_end_ts_kyiv,
            order_date_kyiv AS order_ts_kyiv,
            return_date_kyiv AS return_ts_kyiv,
            last_rebill_date_kyiv AS last_rebill_ts_kyiv
        )
        FROM raw
    )
    ON COLUMNS(* EXCLUDE (file_id, record_no)) INTO NAME column_name VALUE raw_text
)
SELECT
    reference_id, column_name, file_id, file_name, record_no, raw_text,
    count(DISTINCT file_id) OVER (PARTITION BY reference_id, column_name) AS supporting_files
FROM chosen
JOIN offered USING (reference_id, column_name, shown)
JOIN export_files USING (file_id)
LEFT JOIN texts USING (file_id, record_no, column_name)
QUALIFY row_number() OVER (PARTITION BY reference_id, column_name ORDER BY landed_at, file_id, record_no) = 1
