SELECT product, list_price, count(*) AS won_deals, CAST(sum(close_value) AS BIGINT) AS won_value,
       CAST(sum(list_price) AS BIGINT) AS list_value,
       CAST(CAST(sign(sum(close_value)) * ((2 * abs(sum(close_value)) * 1000 + sum(list_price)) // (2 * sum(list_price))) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(18,3)) AS price_ratio
FROM sales_fact WHERE is_won AND close_value IS NOT NULL AND list_price > 0 GROUP BY 1, 2
