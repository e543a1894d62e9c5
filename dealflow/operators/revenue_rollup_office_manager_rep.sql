SELECT 'rep' AS level, regional_office, manager, sales_agent, count(*) AS total_deals,
       count(*) FILTER (WHERE is_won) AS won_deals, CAST(coalesce(sum(close_value) FILTER (WHERE is_won), 0) AS BIGINT) AS total_revenue
FROM sales_fact GROUP BY regional_office, manager, sales_agent
UNION ALL
SELECT 'manager', regional_office, manager, NULL, count(*), count(*) FILTER (WHERE is_won),
       CAST(coalesce(sum(close_value) FILTER (WHERE is_won), 0) AS BIGINT)
FROM sales_fact GROUP BY regional_office, manager
UNION ALL
SELECT 'office', regional_office, NULL, NULL, count(*), count(*) FILTER (WHERE is_won),
       CAST(coalesce(sum(close_value) FILTER (WHERE is_won), 0) AS BIGINT)
FROM sales_fact GROUP BY regional_office
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), count(*) FILTER (WHERE is_won),
       CAST(coalesce(sum(close_value) FILTER (WHERE is_won), 0) AS BIGINT)
FROM sales_fact
