WITH a AS (
    SELECT lower(account) AS k, min(account) AS account, count(*) AS total_deals,
           count(*) FILTER (WHERE is_won) AS won_deals,
           CAST(coalesce(sum(close_value) FILTER (WHERE is_won), 0) AS BIGINT) AS total_revenue
    FROM sales_fact WHERE account IS NOT NULL GROUP BY 1
)
SELECT account, total_deals, won_deals, total_revenue,
       CAST(row_number() OVER (ORDER BY total_revenue DESC, k ASC) AS BIGINT) AS revenue_rank
FROM a ORDER BY total_revenue DESC, k ASC LIMIT 20
