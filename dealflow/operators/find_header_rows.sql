-- Header lines per raw column: rows whose value equals the column's own name.
SELECT 'opportunities' AS table_name, 'opportunity_id' AS column_name, count(*) FILTER (WHERE opportunity_id = 'opportunity_id') AS header_rows FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'sales_agent' AS column_name, count(*) FILTER (WHERE sales_agent = 'sales_agent') AS header_rows FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'product' AS column_name, count(*) FILTER (WHERE product = 'product') AS header_rows FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'account' AS column_name, count(*) FILTER (WHERE account = 'account') AS header_rows FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'deal_stage' AS column_name, count(*) FILTER (WHERE deal_stage = 'deal_stage') AS header_rows FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'engage_date' AS column_name, count(*) FILTER (WHERE engage_date = 'engage_date') AS header_rows FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'close_date' AS column_name, count(*) FILTER (WHERE close_date = 'close_date') AS header_rows FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'close_value' AS column_name, count(*) FILTER (WHERE close_value = 'close_value') AS header_rows FROM opportunities
UNION ALL
SELECT 'accounts' AS table_name, 'account' AS column_name, count(*) FILTER (WHERE account = 'account') AS header_rows FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'sector' AS column_name, count(*) FILTER (WHERE sector = 'sector') AS header_rows FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'year_established' AS column_name, count(*) FILTER (WHERE year_established = 'year_established') AS header_rows FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'revenue' AS column_name, count(*) FILTER (WHERE revenue = 'revenue') AS header_rows FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'employees' AS column_name, count(*) FILTER (WHERE employees = 'employees') AS header_rows FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'office_location' AS column_name, count(*) FILTER (WHERE office_location = 'office_location') AS header_rows FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'subsidiary_of' AS column_name, count(*) FILTER (WHERE subsidiary_of = 'subsidiary_of') AS header_rows FROM accounts
UNION ALL
SELECT 'products' AS table_name, 'product' AS column_name, count(*) FILTER (WHERE product = 'product') AS header_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'series' AS column_name, count(*) FILTER (WHERE series = 'series') AS header_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'sales_price' AS column_name, count(*) FILTER (WHERE sales_price = 'sales_price') AS header_rows FROM products
UNION ALL
SELECT 'sales_teams' AS table_name, 'sales_agent' AS column_name, count(*) FILTER (WHERE sales_agent = 'sales_agent') AS header_rows FROM sales_teams
UNION ALL
SELECT 'sales_teams' AS table_name, 'manager' AS column_name, count(*) FILTER (WHERE manager = 'manager') AS header_rows FROM sales_teams
UNION ALL
SELECT 'sales_teams' AS table_name, 'regional_office' AS column_name, count(*) FILTER (WHERE regional_office = 'regional_office') AS header_rows FROM sales_teams
