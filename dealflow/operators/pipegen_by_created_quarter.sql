SELECT CAST(year(engage_date) AS VARCHAR) || '-Q' || CAST(quarter(engage_date) AS VARCHAR) AS created_quarter,
       regional_office, count(*) AS created_deals,
       CAST(sum(coalesce(close_value, CASE WHEN NOT is_won AND NOT is_lost THEN list_price END)) AS BIGINT) AS pipegen
FROM sales_fact WHERE engage_date IS NOT NULL GROUP BY 1, 2
