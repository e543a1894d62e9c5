WITH won AS (
    SELECT lower(trim(account, ' ')) AS k, strftime(close_date, '%Y-%m') AS close_month, close_date, opportunity_id,
           coalesce(close_value, 0) AS v
    FROM sales_fact WHERE is_won AND close_date IS NOT NULL
), numbered AS (
    SELECT *, k IS NOT NULL AND row_number() OVER (
        PARTITION BY k ORDER BY close_date, opportunity_id NULLS FIRST, v) = 1 AS is_new
    FROM won
), m AS (
    SELECT close_month,
           count(*) FILTER (WHERE is_new) AS new_customer_deals,
           CAST(sum(CASE WHEN is_new THEN v ELSE 0 END) AS BIGINT) AS new_revenue,
           count(*) FILTER (WHERE NOT is_new AND k IS NOT NULL) AS expansion_deals,
           CAST(sum(CASE WHEN NOT is_new AND k IS NOT NULL THEN v ELSE 0 END) AS BIGINT) AS expansion_revenue,
           count(*) FILTER (WHERE k IS NULL) AS no_account_deals,
           CAST(sum(CASE WHEN k IS NULL THEN v ELSE 0 END) AS BIGINT) AS no_account_revenue
    FROM numbered GROUP BY 1
)
SELECT close_month, new_customer_deals, new_revenue, expansion_deals, expansion_revenue,
       CAST(CAST(sign(new_revenue) * sign(new_revenue + expansion_revenue)
            * ((2 * abs(CAST(new_revenue AS HUGEINT)) * 1000 + abs(new_revenue + expansion_revenue))
               // (2 * abs(nullif(new_revenue + expansion_revenue, 0)))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS new_revenue_pct,
       no_account_deals, no_account_revenue
FROM m
