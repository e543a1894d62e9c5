SELECT 'raw' AS layer, 'opportunities' AS table_name, count(*) AS row_count FROM opportunities
UNION ALL SELECT 'raw', 'accounts', count(*) FROM accounts
UNION ALL SELECT 'raw', 'products', count(*) FROM products
UNION ALL SELECT 'raw', 'sales_teams', count(*) FROM sales_teams
UNION ALL SELECT 'staging', 'stg_opportunities', count(*) FROM stg_opportunities
UNION ALL SELECT 'staging', 'stg_accounts', count(*) FROM stg_accounts
UNION ALL SELECT 'staging', 'stg_products', count(*) FROM stg_products
UNION ALL SELECT 'staging', 'stg_sales_teams', count(*) FROM stg_sales_teams
UNION ALL SELECT 'analytics', 'sales_fact', count(*) FROM sales_fact
UNION ALL SELECT 'analytics', 'quarterly_metrics_agg', count(*) FROM quarterly_metrics
UNION ALL SELECT 'analytics', 'rep_performance_agg', count(*) FROM rep_performance
