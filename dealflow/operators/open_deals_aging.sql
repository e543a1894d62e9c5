SELECT regional_office,
       CASE WHEN date_diff('day', engage_date, DATE '2025-01-01') <= 30 THEN 'Fast'
            WHEN date_diff('day', engage_date, DATE '2025-01-01') <= 60 THEN 'Normal' ELSE 'Slow' END AS age_band,
       count(*) AS open_deals, CAST(sum(list_price) AS BIGINT) AS open_value, min(engage_date) AS oldest_engage_date
FROM sales_fact WHERE NOT is_won AND NOT is_lost AND engage_date IS NOT NULL GROUP BY 1, 2
