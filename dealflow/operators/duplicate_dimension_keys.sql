SELECT 'account' AS dimension, lower(account) AS key, count(*) AS row_count, count(DISTINCT account) AS spellings,
       count(DISTINCT struct_pack(sector, year_established, revenue, employees, office_location, subsidiary_of)) > 1 AS conflicting
FROM stg_accounts GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'product', lower(product), count(*), count(DISTINCT product),
       count(DISTINCT struct_pack(series, sales_price)) > 1
FROM stg_products GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'sales_agent', lower(sales_agent), count(*), count(DISTINCT sales_agent),
       count(DISTINCT struct_pack(manager, regional_office)) > 1
FROM stg_sales_teams GROUP BY 2 HAVING count(*) >= 2
