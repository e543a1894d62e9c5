WITH c AS (
    SELECT DISTINCT ON (change_id) * FROM opportunity_changes ORDER BY change_id
), d AS (
    SELECT opportunity_id, change_id, changed_at,
           CASE WHEN regexp_full_match(trim(close_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(trim(close_date, ' '), '%Y-%m-%d') AS DATE) END AS cd
    FROM c WHERE change_type <> 'D'
), p AS (
    SELECT *, lag(cd) OVER (PARTITION BY opportunity_id ORDER BY changed_at, change_id) AS prev,
           first_value(cd) OVER (PARTITION BY opportunity_id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f,
           last_value(cd) OVER (PARTITION BY opportunity_id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS l
    FROM d WHERE cd IS NOT NULL
)
SELECT opportunity_id, count(*) FILTER (WHERE cd > prev) AS slips,
       CAST(sum(CASE WHEN cd > prev THEN date_diff('day', prev, cd) END) AS BIGINT) AS slip_days,
       min(f) AS first_close_date, min(l) AS last_close_date
FROM p GROUP BY opportunity_id HAVING count(*) FILTER (WHERE cd > prev) > 0
