WITH s AS (
    SELECT deal_close_quarter, sales_agent, manager, regional_office,
           CAST(CAST((2000 * count(*) FILTER (WHERE is_won) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS win_rate_pct
    FROM sales_fact WHERE deal_close_quarter IS NOT NULL GROUP BY 1, 2, 3, 4
), c AS (
    SELECT deal_close_quarter,
           CAST(round(CAST(quantile_cont(CAST(win_rate_pct AS DOUBLE), 0.50) AS DECIMAL(24,6)), 1) AS DECIMAL(18,1)) AS p50_win_rate,
           CAST(round(CAST(quantile_cont(CAST(win_rate_pct AS DOUBLE), 0.75) AS DECIMAL(24,6)), 1) AS DECIMAL(18,1)) AS p75_win_rate
    FROM s GROUP BY 1
)
SELECT s.deal_close_quarter, sales_agent, manager, regional_office, win_rate_pct, p50_win_rate, p75_win_rate,
       CASE WHEN win_rate_pct >= p75_win_rate THEN 'Green' WHEN win_rate_pct >= p50_win_rate THEN 'Yellow' ELSE 'Red' END AS g4g_status
FROM s JOIN c ON s.deal_close_quarter = c.deal_close_quarter
