WITH s AS (
    SELECT regional_office, manager, count(*) AS total_deals,
           count(*) FILTER (WHERE is_won) AS won_deals,
           CAST(sum(close_value) AS BIGINT) AS revenue,
           sum(close_value) FILTER (WHERE is_won) AS won_sum,
           count(close_value) FILTER (WHERE is_won) AS won_n,
           sum(days_to_close) FILTER (WHERE is_won) AS days_sum,
           count(days_to_close) FILTER (WHERE is_won) AS days_n
    FROM sales_fact GROUP BY regional_office, manager
), r AS (
    SELECT *, CAST(sign(won_sum) * ((2 * abs(won_sum) + won_n) // (2 * nullif(won_n, 0))) AS BIGINT) AS avg_won
    FROM s
)
SELECT regional_office, manager, total_deals, won_deals,
       CAST(CAST((2000 * won_deals + total_deals) // (2 * total_deals) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS win_rate_pct,
       CASE WHEN revenue IS NOT NULL THEN (CASE WHEN revenue < 0 THEN '-$' ELSE '$' END) || format('{:,}', abs(revenue)) END AS total_revenue,
       CASE WHEN avg_won IS NOT NULL THEN (CASE WHEN avg_won < 0 THEN '-$' ELSE '$' END) || format('{:,}', abs(avg_won)) END AS avg_won_deal_value,
       CAST(CAST(sign(days_sum) * ((20 * abs(days_sum) + days_n) // (2 * nullif(days_n, 0))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS avg_days_to_close
FROM r
