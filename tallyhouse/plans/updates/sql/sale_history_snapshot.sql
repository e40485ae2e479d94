WITH @merged_layers,
known AS (SELECT *, ifnull(written.sent_at, '-infinity') AS known_at FROM typed WHERE reference_id <> ''),
states AS (
    SELECT reference_id, moment, @net_revenue AS revenue_total, has_refund, has_chargeback, subscription_end_ts_kyiv
    FROM (
        SELECT reference_id, moment, max(COLUMNS('_amount$|^has_|_end_ts'))
        FROM (SELECT DISTINCT reference_id, known_at AS moment FROM known)
        JOIN known USING (reference_id)
        WHERE known_at <= moment
        GROUP BY reference_id, moment
    )
),
versions AS (
    SELECT * EXCLUDE (tracked)
    FROM (SELECT *, (revenue_total, has_refund, has_chargeback, subscription_end_ts_kyiv)::VARCHAR AS tracked
        FROM states)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY reference_id ORDER BY moment)
)
SELECT
    reference_id,
    (row_number() OVER timeline)::INT AS version_no,
    nullif(moment, '-infinity') AS valid_from,
    lead(moment) OVER timeline AS valid_to,
    * EXCLUDE (reference_id, moment)
FROM versions
WINDOW timeline AS (PARTITION BY reference_id ORDER BY moment)
