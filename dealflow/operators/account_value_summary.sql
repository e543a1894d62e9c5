SELECT lower(account) AS account_key, min(account) AS account, min(sector) AS sector, count(*) AS total_deals,
       count(*) FILTER (WHERE is_won) AS won_deals,
       CAST(coalesce(sum(close_value) FILTER (WHERE is_won), 0) AS BIGINT) AS total_revenue,
       min(engage_date) AS first_engage_date, max(close_date) AS last_close_date
FROM sales_fact WHERE account IS NOT NULL GROUP BY 1
