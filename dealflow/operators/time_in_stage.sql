WITH c AS (
    SELECT DISTINCT ON (change_id) * FROM opportunity_changes ORDER BY change_id
), s AS (
    SELECT opportunity_id, change_id, changed_at,
           CASE WHEN change_type = 'D' THEN 'deleted'
                ELSE CASE lower(trim(deal_stage, ' ')) WHEN 'won' THEN 'closed_won' WHEN 'lost' THEN 'closed_lost'
                     WHEN 'engaging' THEN 'engaging' WHEN 'prospecting' THEN 'prospecting' ELSE 'unknown' END END AS stage,
           lead(changed_at) OVER (PARTITION BY opportunity_id ORDER BY changed_at, change_id) AS next_at
    FROM c
), d AS (
    SELECT stage, epoch_us(next_at) - epoch_us(changed_at) AS us FROM s WHERE next_at IS NOT NULL
)
SELECT stage, count(*) AS stays,
       CAST(CAST(sign(sum(us)) * ((2 * abs(sum(us)) * 10 + count(*) * 86400000000) // (2 * count(*) * 86400000000)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS avg_days,
       CAST(CAST(sign(max(us)) * ((2 * abs(max(us)) * 10 + 86400000000) // (2 * 86400000000)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS max_days
FROM d GROUP BY stage
