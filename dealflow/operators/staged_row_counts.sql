SELECT 'stg_opportunities' AS table_name, count(*) AS number_of_rows FROM stg_opportunities
UNION ALL SELECT 'stg_accounts', count(*) FROM stg_accounts
UNION ALL SELECT 'stg_products', count(*) FROM stg_products
UNION ALL SELECT 'stg_sales_teams', count(*) FROM stg_sales_teams
