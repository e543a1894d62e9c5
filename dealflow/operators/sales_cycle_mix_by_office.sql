SELECT regional_office, sales_cycle_category, count(*) AS deals, count(*) FILTER (WHERE is_won) AS won_deals,
       CAST(CAST(sign(sum(days_to_close)) * ((20 * abs(sum(days_to_close)) + count(days_to_close)) // (2 * nullif(count(days_to_close), 0))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS avg_days
FROM sales_fact GROUP BY 1, 2
