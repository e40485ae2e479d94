WITH RECURSIVE spelled AS MATERIALIZED (
    SELECT
        sales_agent_name,
        regexp_replace(trim(lower(sales_agent_name), ' '), ' +', ' ', 'g') AS plain_name,
        count(*) AS staged_rows
    FROM sales_export
    WHERE reference_id <> '' AND @named_agent
    GROUP BY ALL
),
shortened AS (
    SELECT plain_name, place, plain_name[:place - 1] || plain_name[place + 1:] AS rest
    FROM (SELECT DISTINCT plain_name, unnest(generate_series(1, length(plain_name))) AS place FROM spelled)
),
links AS MATERIALIZED (
    SELECT a.plain_name AS one, b.plain_name AS other FROM shortened AS a JOIN shortened AS b USING (place, rest)
    UNION
    SELECT unnest([plain_name, rest]), unnest([rest, plain_name])
    FROM shortened
    WHERE rest IN (SELECT plain_name FROM spelled)
),
reached AS (
    SELECT DISTINCT plain_name AS origin, plain_name AS member FROM spelled
    UNION
    SELECT origin, other FROM reached JOIN links ON member = one
)
SELECT
    own.*,
    first(kin.sales_agent_name ORDER BY kin.staged_rows DESC, kin.sales_agent_name) AS canonical_name,
    count(*) AS spellings
FROM spelled AS own
JOIN reached ON origin = own.plain_name
JOIN spelled AS kin ON kin.plain_name = member
GROUP BY ALL
