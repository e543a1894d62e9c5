SELECT deal_close_quarter, deal_size_category, count(*) AS deals, count(*) FILTER (WHERE is_won) AS won_deals,
       CAST(sum(close_value) AS BIGINT) AS total_value
FROM sales_fact WHERE deal_close_quarter IS NOT NULL GROUP BY 1, 2
