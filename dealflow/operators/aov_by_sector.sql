SELECT sector, count(*) AS won_deals, CAST(sum(close_value) AS BIGINT) AS total_revenue,
       CAST(sign(sum(close_value)) * ((2 * abs(sum(close_value)) + count(close_value)) // (2 * nullif(count(close_value), 0))) AS BIGINT) AS avg_order_value
FROM sales_fact WHERE is_won GROUP BY sector
