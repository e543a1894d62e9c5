WITH o AS (
    SELECT trim(engage_date, ' ') AS e, trim(close_date, ' ') AS c, trim(close_value, ' ') AS v FROM opportunities
    WHERE opportunity_id IS NOT NULL AND opportunity_id <> 'opportunity_id'
), a AS (
    SELECT trim(year_established, ' ') AS y, trim(employees, ' ') AS m FROM accounts
    WHERE account IS NOT NULL AND account <> 'account'
), p AS (
    SELECT trim(sales_price, ' ') AS s FROM products WHERE product IS NOT NULL AND product <> 'product'
), t AS (
    SELECT trim(contract_months, ' ') AS m FROM contract_terms
)
SELECT 'opportunities' AS table_name, 'engage_date' AS column_name,
       count(*) FILTER (WHERE e <> '') AS checked_rows,
       count(*) FILTER (WHERE e <> '' AND NOT (regexp_full_match(e, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(e, '%Y-%m-%d') IS NOT NULL)) AS failed_rows
FROM o
UNION ALL
SELECT 'opportunities', 'close_date', count(*) FILTER (WHERE c <> ''),
       count(*) FILTER (WHERE c <> '' AND NOT (regexp_full_match(c, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(c, '%Y-%m-%d') IS NOT NULL))
FROM o
UNION ALL
SELECT 'opportunities', 'close_value', count(*) FILTER (WHERE v <> ''),
       count(*) FILTER (WHERE v <> '' AND NOT (regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(v AS DECIMAL(18,0)) IS NOT NULL))
FROM o
UNION ALL
SELECT 'accounts', 'year_established', count(*) FILTER (WHERE y <> ''),
       count(*) FILTER (WHERE y <> '' AND NOT (regexp_full_match(y, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(y AS DECIMAL(18,0)) IS NOT NULL))
FROM a
UNION ALL
SELECT 'accounts', 'employees', count(*) FILTER (WHERE m <> ''),
       count(*) FILTER (WHERE m <> '' AND NOT (regexp_full_match(m, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(m AS DECIMAL(18,0)) IS NOT NULL))
FROM a
UNION ALL
SELECT 'products', 'sales_price', count(*) FILTER (WHERE s <> ''),
       count(*) FILTER (WHERE s <> '' AND NOT (regexp_full_match(s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(s AS DECIMAL(18,0)) IS NOT NULL))
FROM p
UNION ALL
SELECT 'contract_terms', 'contract_months', count(*) FILTER (WHERE m <> ''),
       count(*) FILTER (WHERE m <> '' AND NOT (regexp_full_match(m, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(m AS DECIMAL(18,0)) IS NOT NULL))
FROM t
