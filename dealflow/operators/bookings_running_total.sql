WITH m AS (
    SELECT regional_office, strftime(close_date, '%Y-%m') AS close_month, count(*) AS won_deals,
           CAST(coalesce(sum(close_value), 0) AS BIGINT) AS bookings
    FROM sales_fact WHERE is_won AND close_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(sum(bookings) OVER (PARTITION BY regional_office, substr(close_month, 1, 4) ORDER BY close_month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_bookings
FROM m
