SELECT deal_stage, count(*) AS total_deals, CAST(sum(close_value) AS BIGINT) AS total_revenue,
       CAST(CAST(sign(sum(close_value)) * ((200 * abs(sum(close_value)) + count(close_value)) // (2 * nullif(count(close_value), 0))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS avg_deal_value,
       CAST(CAST(sign(sum(days_to_close)) * ((20 * abs(sum(days_to_close)) + count(days_to_close)) // (2 * nullif(count(days_to_close), 0))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS avg_days_to_close,
       count(*) FILTER (WHERE is_won) AS won_count, count(*) FILTER (WHERE is_lost) AS lost_count
FROM stg_opportunities GROUP BY deal_stage
