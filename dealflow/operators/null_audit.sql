-- NULL count of every staged column.
SELECT 'stg_opportunities' AS table_name, 'opportunity_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE opportunity_id IS NULL) AS null_count FROM stg_opportunities
UNION ALL
SELECT 'stg_opportunities' AS table_name, 'sales_agent' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sales_agent IS NULL) AS null_count FROM stg_opportunities
UNION ALL
SELECT 'stg_opportunities' AS table_name, 'product' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product IS NULL) AS null_count FROM stg_opportunities
UNION ALL
SELECT 'stg_opportunities' AS table_name, 'account' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE account IS NULL) AS null_count FROM stg_opportunities
UNION ALL
SELECT 'stg_opportunities' AS table_name, 'deal_stage' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE deal_stage IS NULL) AS null_count FROM stg_opportunities
UNION ALL
SELECT 'stg_opportunities' AS table_name, 'engage_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE engage_date IS NULL) AS null_count FROM stg_opportunities
UNION ALL
SELECT 'stg_opportunities' AS table_name, 'close_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE close_date IS NULL) AS null_count FROM stg_opportunities
UNION ALL
SELECT 'stg_opportunities' AS table_name, 'close_value' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE close_value IS NULL) AS null_count FROM stg_opportunities
UNION ALL
SELECT 'stg_opportunities' AS table_name, 'is_won' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE is_won IS NULL) AS null_count FROM stg_opportunities
UNION ALL
SELECT 'stg_opportunities' AS table_name, 'is_lost' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE is_lost IS NULL) AS null_count FROM stg_opportunities
UNION ALL
SELECT 'stg_opportunities' AS table_name, 'days_to_close' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE days_to_close IS NULL) AS null_count FROM stg_opportunities
UNION ALL
SELECT 'stg_accounts' AS table_name, 'account' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE account IS NULL) AS null_count FROM stg_accounts
UNION ALL
SELECT 'stg_accounts' AS table_name, 'sector' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sector IS NULL) AS null_count FROM stg_accounts
UNION ALL
SELECT 'stg_accounts' AS table_name, 'year_established' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE year_established IS NULL) AS null_count FROM stg_accounts
UNION ALL
SELECT 'stg_accounts' AS table_name, 'revenue' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE revenue IS NULL) AS null_count FROM stg_accounts
UNION ALL
SELECT 'stg_accounts' AS table_name, 'employees' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE employees IS NULL) AS null_count FROM stg_accounts
UNION ALL
SELECT 'stg_accounts' AS table_name, 'office_location' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE office_location IS NULL) AS null_count FROM stg_accounts
UNION ALL
SELECT 'stg_accounts' AS table_name, 'subsidiary_of' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE subsidiary_of IS NULL) AS null_count FROM stg_accounts
UNION ALL
SELECT 'stg_products' AS table_name, 'product' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product IS NULL) AS null_count FROM stg_products
UNION ALL
SELECT 'stg_products' AS table_name, 'series' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE series IS NULL) AS null_count FROM stg_products
UNION ALL
SELECT 'stg_products' AS table_name, 'sales_price' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sales_price IS NULL) AS null_count FROM stg_products
UNION ALL
SELECT 'stg_sales_teams' AS table_name, 'sales_agent' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sales_agent IS NULL) AS null_count FROM stg_sales_teams
UNION ALL
SELECT 'stg_sales_teams' AS table_name, 'manager' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE manager IS NULL) AS null_count FROM stg_sales_teams
UNION ALL
SELECT 'stg_sales_teams' AS table_name, 'regional_office' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE regional_office IS NULL) AS null_count FROM stg_sales_teams
