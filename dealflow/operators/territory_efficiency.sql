WITH o AS (
    SELECT deal_close_quarter, regional_office,
           count(DISTINCT sales_agent) AS active_reps,
           count(DISTINCT lower(trim(account, ' '))) AS accounts,
           count(*) AS total_deals,
           CAST(CAST((2000 * count(*) FILTER (WHERE is_won) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS win_rate_pct,
           CAST(coalesce(sum(close_value) FILTER (WHERE is_won), 0) AS BIGINT) AS total_revenue
    FROM sales_fact WHERE deal_close_quarter IS NOT NULL GROUP BY 1, 2
), q AS (
    SELECT *, CAST(sum(total_revenue) OVER (PARTITION BY deal_close_quarter) AS HUGEINT) AS qr,
           CAST(sum(active_reps) OVER (PARTITION BY deal_close_quarter) AS HUGEINT) AS qn
    FROM o
)
SELECT deal_close_quarter, regional_office, active_reps, accounts, total_deals, win_rate_pct, total_revenue,
       CAST(sign(total_revenue) * sign(active_reps) * ((2 * abs(total_revenue) + abs(active_reps)) // (2 * abs(nullif(active_reps, 0)))) AS BIGINT) AS revenue_per_rep,
       CAST(CAST(sign(total_revenue) * sign(qr) * ((2 * abs(CAST(total_revenue AS HUGEINT)) * 1000 + abs(qr)) // (2 * abs(nullif(qr, 0)))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS revenue_share_pct,
       CAST(CAST(sign(active_reps) * sign(qn) * ((2 * abs(CAST(active_reps AS HUGEINT)) * 1000 + abs(qn)) // (2 * abs(nullif(qn, 0)))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS rep_share_pct,
       CAST(CAST(sign(total_revenue * qn) * sign(active_reps * qr) * ((2 * abs(total_revenue * qn) * 100 + abs(active_reps * qr)) // (2 * abs(nullif(active_reps * qr, 0)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS efficiency_index
FROM q
