SELECT g4g_status, count(*) AS rep_count,
       CAST(CAST(sign(sum(CAST(win_rate_pct * 10 AS BIGINT))) * ((2 * abs(sum(CAST(win_rate_pct * 10 AS BIGINT))) + count(win_rate_pct))
            // (2 * count(win_rate_pct))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS avg_win_rate,
       CAST(sign(sum(total_revenue)) * ((2 * abs(sum(total_revenue)) + count(total_revenue)) // (2 * nullif(count(total_revenue), 0))) AS BIGINT) AS avg_revenue
FROM rep_performance GROUP BY g4g_status
