WITH c AS (
    SELECT DISTINCT ON (change_id) * FROM opportunity_changes ORDER BY change_id
), s AS (
    SELECT opportunity_id, change_id, changed_at,
           CASE WHEN change_type = 'D' THEN 'deleted'
                ELSE CASE lower(trim(deal_stage, ' ')) WHEN 'won' THEN 'closed_won' WHEN 'lost' THEN 'closed_lost'
                     WHEN 'engaging' THEN 'engaging' WHEN 'prospecting' THEN 'prospecting' ELSE 'unknown' END END AS stage
    FROM c
), t AS (
    SELECT opportunity_id, coalesce(lag(stage) OVER (PARTITION BY opportunity_id ORDER BY changed_at, change_id), 'start') AS from_stage,
           stage AS to_stage
    FROM s
)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT opportunity_id) AS opportunities
FROM t GROUP BY 1, 2
