WITH c AS (
    SELECT DISTINCT ON (change_id) * FROM opportunity_changes ORDER BY change_id
), l AS (
    SELECT opportunity_id, arg_max(struct_pack(change_type, deal_stage), struct_pack(changed_at, change_id)) AS cur
    FROM c WHERE change_type IN ('I', 'U', 'D') GROUP BY opportunity_id
)
SELECT CASE lower(trim(cur.deal_stage, ' ')) WHEN 'won' THEN 'closed_won' WHEN 'lost' THEN 'closed_lost'
            WHEN 'engaging' THEN 'engaging' WHEN 'prospecting' THEN 'prospecting' ELSE 'unknown' END AS deal_stage,
       count(*) AS opportunities
FROM l WHERE cur.change_type <> 'D' GROUP BY 1
