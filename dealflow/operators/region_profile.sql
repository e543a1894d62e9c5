SELECT regional_office, count(*) AS quarters,
       min(variance_from_quarter_avg) AS min_variance, max(variance_from_quarter_avg) AS max_variance,
       CAST(max(variance_from_quarter_avg) - min(variance_from_quarter_avg) AS DECIMAL(18,1)) AS variance_spread,
       CAST(sum(total_deals) AS BIGINT) AS total_deals,
       CAST(CAST((2 * sum(CAST(win_rate_pct * 10 AS BIGINT)) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS mean_win_rate
FROM quarter_region_benchmark GROUP BY regional_office
