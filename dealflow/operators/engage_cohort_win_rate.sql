WITH c AS (
    SELECT CAST(year(engage_date) AS VARCHAR) || '-Q' || CAST(quarter(engage_date) AS VARCHAR) AS created_quarter,
           count(*) AS created_deals, count(*) FILTER (WHERE is_won) AS won_deals, count(*) FILTER (WHERE is_lost) AS lost_deals
    FROM sales_fact WHERE engage_date IS NOT NULL GROUP BY 1
)
SELECT created_quarter, created_deals, won_deals, lost_deals, created_deals - won_deals - lost_deals AS open_deals,
       CAST(CAST((2000 * won_deals + (won_deals + lost_deals)) // (2 * nullif(won_deals + lost_deals, 0)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS closed_win_rate_pct
FROM c
