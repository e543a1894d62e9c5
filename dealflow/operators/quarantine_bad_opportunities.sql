WITH typed AS (
    SELECT opportunity_id, sales_agent, product, account, stage_text, engage_text, close_text, value_text,
           CASE WHEN regexp_full_match(engage_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(engage_text, '%Y-%m-%d') AS DATE) END AS ed,
           CASE WHEN regexp_full_match(close_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(close_text, '%Y-%m-%d') AS DATE) END AS cd,
           CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(value_text AS DECIMAL(18,0)) END AS cv,
           count(*) OVER (PARTITION BY opportunity_id) AS id_rows
    FROM opp_text
), flagged AS (
    SELECT opportunity_id, unnest(list_filter([
        CASE WHEN stage_text IS NULL OR stage_text NOT IN ('won', 'lost', 'engaging', 'prospecting') THEN 'unknown_stage' END,
        CASE WHEN coalesce(engage_text, '') <> '' AND ed IS NULL THEN 'bad_engage_date' END,
        CASE WHEN coalesce(close_text, '') <> '' AND cd IS NULL THEN 'bad_close_date' END,
        CASE WHEN coalesce(value_text, '') <> '' AND cv IS NULL THEN 'bad_close_value' END,
        CASE WHEN date_diff('day', ed, cd) < 0 THEN 'negative_cycle' END,
        CASE WHEN product IS NOT NULL AND lower(product) NOT IN (SELECT lower(product) FROM stg_products WHERE product IS NOT NULL) THEN 'orphan_product' END,
        CASE WHEN account IS NOT NULL AND lower(account) NOT IN (SELECT lower(account) FROM stg_accounts WHERE account IS NOT NULL) THEN 'orphan_account' END,
        CASE WHEN sales_agent IS NOT NULL AND lower(sales_agent) NOT IN (SELECT lower(sales_agent) FROM stg_sales_teams WHERE sales_agent IS NOT NULL) THEN 'orphan_agent' END,
        CASE WHEN id_rows >= 2 THEN 'duplicate_id' END
    ], lambda x: x IS NOT NULL)) AS reason
    FROM typed
)
SELECT opportunity_id, reason, count(*) AS rows FROM flagged GROUP BY opportunity_id, reason
