SELECT deal_close_quarter, count(*) AS row_count FROM sales_fact GROUP BY deal_close_quarter
