WITH status AS (
    SELECT g4g_status,
           CAST(CAST(((2 * sum(CAST(win_rate_pct * 10 AS BIGINT))) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS r
    FROM rep_performance GROUP BY g4g_status
), rates AS (
    SELECT max(r) FILTER (WHERE g4g_status = 'Green') AS g, max(r) FILTER (WHERE g4g_status = 'Yellow') AS y,
           max(r) FILTER (WHERE g4g_status = 'Red') AS rd
    FROM status
), top_open AS (
    SELECT open_deals FROM rep_performance WHERE open_deals > 0
    ORDER BY open_pipeline_value DESC NULLS LAST, sales_agent ASC NULLS LAST, manager ASC NULLS LAST,
             regional_office ASC NULLS LAST
    LIMIT 10
), checks AS (
    SELECT 'no_header_in_staging' AS check_name,
           (SELECT count(*) FROM stg_opportunities WHERE opportunity_id = 'opportunity_id')
           + (SELECT count(*) FROM stg_accounts WHERE account = 'account')
           + (SELECT count(*) FROM stg_products WHERE product = 'product')
           + (SELECT count(*) FROM stg_sales_teams WHERE sales_agent = 'sales_agent') AS offenders
    UNION ALL
    SELECT 'fact_rows_match_staging', abs((SELECT count(*) FROM sales_fact) - (SELECT count(*) FROM stg_opportunities))
    UNION ALL
    SELECT 'wins_only_closed_won', (SELECT count(*) FROM stg_opportunities WHERE is_won AND deal_stage <> 'closed_won')
    UNION ALL
    SELECT 'losses_only_closed_lost', (SELECT count(*) FROM stg_opportunities WHERE is_lost AND deal_stage <> 'closed_lost')
    UNION ALL
    SELECT 'speed_labels_cover_reps',
           abs((SELECT count(*) FROM rep_performance)
               - (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM rep_performance GROUP BY closing_speed)))
    UNION ALL
    SELECT 'status_order',
           CASE WHEN coalesce(g > y, true) AND coalesce(y > rd, true) AND coalesce(g > rd, true) THEN 0 ELSE 1 END
    FROM rates
    UNION ALL
    SELECT 'top_open_within_limit',
           greatest((SELECT count(*) FROM top_open) - 10, 0) + (SELECT count(*) FROM top_open WHERE open_deals <= 0)
)
SELECT check_name, CAST(offenders AS BIGINT) AS offenders, offenders = 0 AS passed FROM checks
