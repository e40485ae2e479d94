-- The report of the seven checks on fact.
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('not_null', 'reference_id', (SELECT count(*) - count(reference_id) FROM fact)),
    ('not_null', 'country', (SELECT count(*) - count(country) FROM fact)),
    ('not_null', 'product_name', (SELECT count(*) - count(product_name) FROM fact)),
    ('not_null', 'source', (SELECT count(*) - count(source) FROM fact)),
    ('unique', 'reference_id', (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY reference_id HAVING count(*) > 1))),
    ('between', 'number_of_rebills', (SELECT count(*) FROM fact WHERE number_of_rebills < 0)),
    ('between', 'revenue_total', (SELECT count(*) FROM fact WHERE revenue_total < -9999999999))
) AS checks (check_name, column_name, failures)
