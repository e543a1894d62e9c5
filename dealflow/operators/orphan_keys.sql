SELECT 'product' AS dimension, lower(product) AS key, count(*) AS row_count FROM stg_opportunities
WHERE product IS NOT NULL AND lower(product) NOT IN (SELECT lower(product) FROM stg_products WHERE product IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'account', lower(account), count(*) FROM stg_opportunities
WHERE account IS NOT NULL AND lower(account) NOT IN (SELECT lower(account) FROM stg_accounts WHERE account IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'sales_agent', lower(sales_agent), count(*) FROM stg_opportunities
WHERE sales_agent IS NOT NULL AND lower(sales_agent) NOT IN (SELECT lower(sales_agent) FROM stg_sales_teams WHERE sales_agent IS NOT NULL)
GROUP BY 2
