SELECT deal_close_quarter, sales_agent, manager, regional_office, count(*) AS total_deals,
       count(*) FILTER (WHERE is_won) AS won_deals, count(*) FILTER (WHERE is_lost) AS lost_deals,
       CAST(CAST((2000 * count(*) FILTER (WHERE is_won) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS win_rate_pct,
       CAST(sum(CASE WHEN is_won THEN close_value ELSE 0 END) AS BIGINT) AS total_revenue
FROM sales_fact WHERE deal_close_quarter IS NOT NULL GROUP BY 1, 2, 3, 4
