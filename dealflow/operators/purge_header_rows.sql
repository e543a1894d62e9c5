SELECT * FROM opportunities WHERE opportunity_id IS DISTINCT FROM 'opportunity_id'
