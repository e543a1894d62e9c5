SELECT opportunity_id, count(*) AS row_count,
       count(DISTINCT struct_pack(opportunity_id, sales_agent, product, account, deal_stage, engage_date, close_date, close_value)) AS distinct_rows
FROM opportunities
WHERE opportunity_id IS NOT NULL AND opportunity_id <> 'opportunity_id'
GROUP BY opportunity_id HAVING count(*) >= 2
