SELECT 'opportunities' AS table_name, count(*) AS row_count FROM opportunities
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'sales_teams', count(*) FROM sales_teams
