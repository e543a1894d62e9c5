WITH deals AS (
    SELECT opportunity_id, count(*) FILTER (WHERE is_won) AS won_rows,
           CAST(coalesce(sum(close_value) FILTER (WHERE is_won), 0) AS BIGINT) AS won_value
    FROM stg_opportunities GROUP BY opportunity_id
),
lines AS (
    SELECT opportunity_id,
           CASE WHEN regexp_full_match(trim(contract_months, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(TRY_CAST(trim(contract_months, ' ') AS DECIMAL(18,0)) AS BIGINT) END AS months
    FROM contract_terms
),
billed AS (
    SELECT opportunity_id, count(DISTINCT months) FILTER (WHERE months > 0) AS terms FROM lines GROUP BY opportunity_id
)
SELECT coalesce(d.opportunity_id, b.opportunity_id) AS opportunity_id,
       CASE WHEN d.opportunity_id IS NULL THEN 'unknown_deal'
            WHEN d.won_rows = 0 THEN 'not_won'
            WHEN b.opportunity_id IS NULL THEN 'not_billed'
            WHEN b.terms = 0 THEN 'no_term'
            WHEN b.terms > 1 THEN 'conflicting_terms'
            ELSE 'matched' END AS status,
       coalesce(d.won_rows, 0) AS won_rows, coalesce(d.won_value, 0) AS won_value, coalesce(b.terms, 0) AS terms
FROM deals d FULL JOIN billed b ON d.opportunity_id = b.opportunity_id
WHERE d.won_rows > 0 OR b.opportunity_id IS NOT NULL
