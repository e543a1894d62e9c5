WITH o AS (
    SELECT regional_office, count(*) AS total_deals, count(*) FILTER (WHERE is_won) AS won_deals,
           CAST(CAST((2000 * count(*) FILTER (WHERE is_won) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS win_rate_pct
    FROM sales_fact GROUP BY regional_office
)
SELECT *, CAST(rank() OVER (ORDER BY total_deals DESC) AS BIGINT) AS volume_rank,
       CAST(rank() OVER (ORDER BY win_rate_pct DESC) AS BIGINT) AS win_rate_rank
FROM o
