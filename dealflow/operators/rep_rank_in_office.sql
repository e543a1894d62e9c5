SELECT regional_office, sales_agent, manager, total_revenue,
       CAST(rank() OVER (PARTITION BY regional_office ORDER BY total_revenue DESC NULLS LAST) AS BIGINT) AS revenue_rank,
       CAST(sum(total_revenue) OVER (PARTITION BY regional_office) AS BIGINT) AS office_revenue,
       CAST(CAST(sign(total_revenue) * sign(sum(total_revenue) OVER (PARTITION BY regional_office))
            * ((2 * abs(total_revenue) * 1000 + abs(sum(total_revenue) OVER (PARTITION BY regional_office)))
               // (2 * abs(nullif(sum(total_revenue) OVER (PARTITION BY regional_office), 0)))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS revenue_share_pct
FROM rep_base
