WITH @export_layers,
described AS (
    SELECT
        reference_id,
        list_transform(
            [list(COLUMNS(* EXCLUDE (reference_id, sales_agent_name, has_chargeback, has_refund)))],
            lambda cells: {
                distinct_values: list_unique(cells)::BIGINT,
                filled_rows: list_count(cells),
                winning_rows: map_values(list_histogram(cells))[-1]::BIGINT
            }
        )[1]
    FROM staged
    GROUP BY reference_id
)
SELECT reference_id, column_name, unnest(figures)
FROM described UNPIVOT (figures FOR column_name IN (COLUMNS(* EXCLUDE (reference_id))))
WHERE figures.distinct_values > 1
