SELECT closing_speed, count(*) AS rep_count,
       CAST(CAST(sign(sum(CAST(avg_days_to_close * 10 AS BIGINT))) * ((2 * abs(sum(CAST(avg_days_to_close * 10 AS BIGINT))) + count(avg_days_to_close))
            // (2 * nullif(count(avg_days_to_close), 0))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS avg_days,
       min(avg_days_to_close) AS min_days, max(avg_days_to_close) AS max_days
FROM rep_performance GROUP BY closing_speed
