SELECT deal_close_quarter, CAST(sum(total_deals) AS BIGINT) AS total_deals, CAST(sum(won_deals) AS BIGINT) AS won_deals,
       CAST(CAST((2000 * sum(won_deals) + sum(total_deals)) // (2 * sum(total_deals)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS win_rate_pct
FROM quarterly_metrics GROUP BY deal_close_quarter
