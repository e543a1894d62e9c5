WITH terms AS (SELECT DISTINCT opportunity_id, contract_months FROM contract_terms),
j AS (
    SELECT o.opportunity_id, o.close_value,
           CASE WHEN regexp_full_match(trim(t.contract_months, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(TRY_CAST(trim(t.contract_months, ' ') AS DECIMAL(18,0)) AS BIGINT) END AS contract_months
    FROM stg_opportunities o JOIN terms t ON o.opportunity_id = t.opportunity_id
    WHERE o.is_won
)
SELECT opportunity_id, close_value, contract_months,
       CAST(CAST(sign(close_value) * sign(contract_months) * ((2 * abs(close_value * 12) * 100 + abs(contract_months))
            // (2 * abs(nullif(contract_months, 0)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS acv
FROM j
