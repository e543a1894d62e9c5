SELECT product, series, list_price, count(*) AS total_deals, count(*) FILTER (WHERE is_won) AS won_deals,
       CAST(CAST((2000 * count(*) FILTER (WHERE is_won) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS win_rate_pct,
       CAST(sum(CASE WHEN is_won THEN close_value ELSE 0 END) AS BIGINT) AS total_revenue,
       CAST(sign(sum(close_value) FILTER (WHERE is_won)) * ((2 * abs(sum(close_value) FILTER (WHERE is_won)) + count(close_value) FILTER (WHERE is_won))
            // (2 * nullif(count(close_value) FILTER (WHERE is_won), 0))) AS BIGINT) AS avg_order_value
FROM sales_fact GROUP BY product, series, list_price
