WITH c AS (
    SELECT DISTINCT ON (change_id) change_id, epoch_us(changed_at) AS chg, epoch_us(received_at) AS recv FROM opportunity_changes ORDER BY change_id
), m AS (
    SELECT *, max(chg) OVER (ORDER BY recv RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM c
)
SELECT CAST(make_timestamp(chg) AS DATE) AS change_date, count(*) AS changes,
       count(*) FILTER (WHERE chg < seen - 86400000000) AS late_changes,
       CAST(floor(max(recv - chg) / 1000000) AS BIGINT) AS max_delay_seconds
FROM m GROUP BY 1
