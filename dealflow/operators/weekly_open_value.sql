WITH deals AS (
    SELECT regional_office, engage_date, close_date, is_won OR is_lost AS closed, coalesce(list_price, 0) AS price
    FROM sales_fact WHERE engage_date IS NOT NULL
),
mondays AS (
    SELECT CAST(unnest(generate_series(date_trunc('week', min(engage_date)), DATE '2025-01-01', INTERVAL 7 DAY)) AS DATE) AS day
    FROM deals
)
SELECT day AS snapshot_date, regional_office, count(*) AS open_deals, CAST(sum(price) AS BIGINT) AS open_value
FROM mondays JOIN deals ON engage_date <= day AND (NOT closed OR day < close_date)
GROUP BY day, regional_office
