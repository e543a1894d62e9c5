SELECT regional_office, CAST(substr(deal_close_quarter, 1, 4) AS INTEGER) AS close_year,
       max(total_revenue) FILTER (WHERE substr(deal_close_quarter, 7, 1) = '1') AS q1_revenue,
       max(total_revenue) FILTER (WHERE substr(deal_close_quarter, 7, 1) = '2') AS q2_revenue,
       max(total_revenue) FILTER (WHERE substr(deal_close_quarter, 7, 1) = '3') AS q3_revenue,
       max(total_revenue) FILTER (WHERE substr(deal_close_quarter, 7, 1) = '4') AS q4_revenue,
       CAST(sum(total_revenue) AS BIGINT) AS year_revenue
FROM quarterly_metrics GROUP BY 1, 2
