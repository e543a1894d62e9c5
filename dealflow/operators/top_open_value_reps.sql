SELECT sales_agent, open_deals, open_pipeline_value, avg_order_value
FROM rep_performance WHERE open_deals > 0
ORDER BY open_pipeline_value DESC NULLS LAST, sales_agent ASC NULLS LAST, manager ASC NULLS LAST,
         regional_office ASC NULLS LAST
LIMIT 10
