WITH s AS (
    SELECT deal_close_quarter, regional_office, count(*) AS closed_deals,
           count(*) FILTER (WHERE is_won) AS won_deals,
           CAST(sum(close_value) FILTER (WHERE is_won) AS HUGEINT) AS sv,
           count(close_value) FILTER (WHERE is_won) AS nv,
           CAST(sum(days_to_close) FILTER (WHERE is_won) AS HUGEINT) AS sd,
           count(days_to_close) FILTER (WHERE is_won) AS nd
    FROM sales_fact
    WHERE deal_close_quarter IS NOT NULL AND (is_won OR is_lost)
    GROUP BY deal_close_quarter, regional_office
), r AS (
    SELECT *, won_deals * sv * nd AS num, CASE WHEN sd > 0 THEN nv * sd END AS den FROM s
)
SELECT deal_close_quarter, regional_office, closed_deals, won_deals,
       CAST(CAST((2000 * won_deals + closed_deals) // (2 * closed_deals) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS win_rate_pct,
       CAST(sign(sv) * ((2 * abs(sv) + nv) // (2 * nullif(nv, 0))) AS BIGINT) AS avg_won_value,
       CAST(CAST(sign(sd) * ((20 * abs(sd) + nd) // (2 * nullif(nd, 0))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS avg_cycle_days,
       CAST(CAST(sign(num) * ((200 * abs(num) + den) // (2 * nullif(den, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS velocity_per_day
FROM r
