SELECT deal_stage, count(*) AS count FROM opportunities GROUP BY deal_stage
