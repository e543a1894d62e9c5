WITH q AS (
    SELECT *, CAST(substr(deal_close_quarter, 1, 4) AS INTEGER) AS y, CAST(substr(deal_close_quarter, 7, 1) AS INTEGER) AS n
    FROM quarterly_metrics
)
SELECT c.deal_close_quarter, c.regional_office, c.total_revenue, p.total_revenue AS prev_revenue,
       CAST(CAST(sign(c.total_revenue - p.total_revenue) * sign(p.total_revenue)
            * ((2 * abs(c.total_revenue - p.total_revenue) * 1000 + abs(p.total_revenue)) // (2 * abs(nullif(p.total_revenue, 0))))
            AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS change_pct
FROM q c LEFT JOIN q p
  ON c.regional_office IS NOT DISTINCT FROM p.regional_office
 AND p.y * 4 + p.n = c.y * 4 + c.n - 1
