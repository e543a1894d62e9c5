SELECT regional_office, count(*) AS won_deals,
       CAST(round(CAST(quantile_cont(CAST(days_to_close AS DOUBLE), 0.25) AS DECIMAL(24,6)), 1) AS DECIMAL(18,1)) AS p25,
       CAST(round(CAST(quantile_cont(CAST(days_to_close AS DOUBLE), 0.50) AS DECIMAL(24,6)), 1) AS DECIMAL(18,1)) AS p50,
       CAST(round(CAST(quantile_cont(CAST(days_to_close AS DOUBLE), 0.75) AS DECIMAL(24,6)), 1) AS DECIMAL(18,1)) AS p75
FROM sales_fact WHERE is_won AND days_to_close IS NOT NULL GROUP BY 1
