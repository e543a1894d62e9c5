WITH c AS (
    SELECT DISTINCT ON (change_id) * FROM opportunity_changes ORDER BY change_id
), s AS (
    SELECT opportunity_id, change_id, changed_at,
           CASE WHEN change_type = 'D' THEN 'deleted'
                ELSE CASE lower(trim(deal_stage, ' ')) WHEN 'won' THEN 'closed_won' WHEN 'lost' THEN 'closed_lost'
                     WHEN 'engaging' THEN 'engaging' WHEN 'prospecting' THEN 'prospecting' ELSE 'unknown' END END AS stage
    FROM c
), h AS (
    SELECT *, coalesce(lag(stage) OVER (PARTITION BY opportunity_id ORDER BY changed_at, change_id), 'start') AS from_stage
    FROM s
), d AS (
    SELECT opportunity_id,
           arg_max(stage, struct_pack(a := changed_at, b := change_id)) AS deal_stage,
           arg_max(changed_at, struct_pack(a := changed_at, b := change_id)) FILTER (WHERE from_stage <> stage) AS stage_entered_at,
           max(changed_at) AS last_change_at,
           count(*) AS changes
    FROM h GROUP BY opportunity_id
    UNION ALL
    SELECT opportunity_id, arg_min(deal_stage, struct_pack(a := engage_date, b := deal_stage)),
           CAST(min(engage_date) AS TIMESTAMP), NULL, 0
    FROM stg_opportunities
    WHERE deal_stage IN ('engaging', 'prospecting', 'unknown') AND engage_date IS NOT NULL
      AND opportunity_id IS NOT NULL AND opportunity_id NOT IN (SELECT opportunity_id FROM opportunity_changes)
    GROUP BY opportunity_id
), n AS (
    SELECT max(last_change_at) AS now FROM d
)
SELECT opportunity_id, deal_stage, stage_entered_at, last_change_at,
       CAST(floor((epoch_us(now) - epoch_us(stage_entered_at)) / 86400000000) AS BIGINT) AS days_in_stage,
       changes
FROM d, n
WHERE deal_stage IN ('engaging', 'prospecting', 'unknown')
  AND floor((epoch_us(now) - epoch_us(stage_entered_at)) / 86400000000) >= 60
