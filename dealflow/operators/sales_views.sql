-- Shared definitions for the reference SQL of the reports (DuckDB dialect).
-- Reads the export tables opportunities, accounts, products and sales_teams and
-- derives the staged tables, the de-duplicated dimensions and the sales fact.
WITH
opp_text AS (
    SELECT opportunity_id,
           trim(sales_agent, ' ') AS sales_agent,
           trim(product, ' ') AS product,
           trim(account, ' ') AS account,
           lower(trim(deal_stage, ' ')) AS stage_text,
           trim(engage_date, ' ') AS engage_text,
           trim(close_date, ' ') AS close_text,
           trim(close_value, ' ') AS value_text
    FROM opportunities
    WHERE opportunity_id IS NOT NULL AND opportunity_id <> 'opportunity_id'
),
opp_typed AS (
    SELECT opportunity_id, sales_agent, product, account,
           CASE stage_text WHEN 'won' THEN 'closed_won' WHEN 'lost' THEN 'closed_lost'
                WHEN 'engaging' THEN 'engaging' WHEN 'prospecting' THEN 'prospecting'
                ELSE 'unknown' END AS deal_stage,
           CASE WHEN regexp_full_match(engage_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(engage_text, '%Y-%m-%d') AS DATE) END AS engage_date,
           CASE WHEN regexp_full_match(close_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(close_text, '%Y-%m-%d') AS DATE) END AS close_date,
           CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(TRY_CAST(value_text AS DECIMAL(18,0)) AS BIGINT) END AS close_value,
           coalesce(stage_text = 'won', false) AS is_won,
           coalesce(stage_text = 'lost', false) AS is_lost
    FROM opp_text
),
stg_opportunities AS (
    SELECT *, CAST(date_diff('day', engage_date, close_date) AS BIGINT) AS days_to_close
    FROM opp_typed
),
stg_accounts AS (
    SELECT trim(account, ' ') AS account,
           trim(sector, ' ') AS sector,
           CASE WHEN regexp_full_match(trim(year_established, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(TRY_CAST(trim(year_established, ' ') AS DECIMAL(18,0)) AS BIGINT) END AS year_established,
           trim(revenue, ' ') AS revenue,
           CASE WHEN regexp_full_match(trim(employees, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(TRY_CAST(trim(employees, ' ') AS DECIMAL(18,0)) AS BIGINT) END AS employees,
           trim(office_location, ' ') AS office_location,
           trim(subsidiary_of, ' ') AS subsidiary_of
    FROM accounts
    WHERE account IS NOT NULL AND account <> 'account'
),
stg_products AS (
    SELECT trim(product, ' ') AS product,
           trim(series, ' ') AS series,
           CASE WHEN regexp_full_match(trim(sales_price, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(TRY_CAST(trim(sales_price, ' ') AS DECIMAL(18,0)) AS BIGINT) END AS sales_price
    FROM products
    WHERE product IS NOT NULL AND product <> 'product'
),
stg_sales_teams AS (
    SELECT trim(sales_agent, ' ') AS sales_agent,
           trim(manager, ' ') AS manager,
           trim(regional_office, ' ') AS regional_office
    FROM sales_teams
    WHERE sales_agent IS NOT NULL AND sales_agent <> 'sales_agent'
),
dim_products AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT lower(product) AS product_key, product, series, sales_price,
               row_number() OVER (PARTITION BY lower(product)
                                  ORDER BY product ASC NULLS LAST, series ASC NULLS LAST,
                                           sales_price ASC NULLS LAST) AS rn
        FROM stg_products) WHERE rn = 1
),
dim_accounts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT lower(account) AS account_key, *,
               row_number() OVER (PARTITION BY lower(account)
                                  ORDER BY account ASC NULLS LAST, sector ASC NULLS LAST,
                                           year_established ASC NULLS LAST, revenue ASC NULLS LAST,
                                           employees ASC NULLS LAST, office_location ASC NULLS LAST,
                                           subsidiary_of ASC NULLS LAST) AS rn
        FROM stg_accounts) WHERE rn = 1
),
dim_teams AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT lower(sales_agent) AS agent_key, sales_agent, manager, regional_office,
               row_number() OVER (PARTITION BY lower(sales_agent)
                                  ORDER BY sales_agent ASC NULLS LAST, manager ASC NULLS LAST,
                                           regional_office ASC NULLS LAST) AS rn
        FROM stg_sales_teams) WHERE rn = 1
),
sales_fact AS (
    SELECT o.opportunity_id,
           coalesce(t.sales_agent, o.sales_agent) AS sales_agent,
           coalesce(p.product, o.product) AS product,
           coalesce(a.account, o.account) AS account,
           o.deal_stage, o.engage_date, o.close_date, o.close_value, o.is_won, o.is_lost, o.days_to_close,
           p.series, p.sales_price AS list_price,
           a.sector, a.year_established, a.revenue, a.employees, a.office_location, a.subsidiary_of,
           t.manager, t.regional_office,
           CASE WHEN o.close_value >= 30000 THEN 'Large' WHEN o.close_value >= 10000 THEN 'Medium'
                WHEN o.close_value > 0 THEN 'Small' ELSE 'Unknown' END AS deal_size_category,
           CASE WHEN o.days_to_close <= 30 THEN 'Fast' WHEN o.days_to_close <= 60 THEN 'Normal'
                ELSE 'Slow' END AS sales_cycle_category,
           CAST(year(o.close_date) AS VARCHAR) || '-Q' || CAST(quarter(o.close_date) AS VARCHAR) AS deal_close_quarter
    FROM stg_opportunities o
    LEFT JOIN dim_products p ON lower(o.product) = p.product_key
    LEFT JOIN dim_accounts a ON lower(o.account) = a.account_key
    LEFT JOIN dim_teams t ON lower(o.sales_agent) = t.agent_key
),
quarterly_sums AS (
    SELECT deal_close_quarter, regional_office,
           count(*) AS total_deals,
           count(*) FILTER (WHERE is_won) AS won_deals,
           count(*) FILTER (WHERE is_lost) AS lost_deals,
           sum(CASE WHEN is_won THEN close_value ELSE 0 END) AS total_revenue,
           sum(close_value) AS total_pipeline_value,
           sum(close_value) FILTER (WHERE is_won) AS won_value_sum,
           count(close_value) FILTER (WHERE is_won) AS won_value_n,
           sum(days_to_close) FILTER (WHERE is_won) AS won_days_sum,
           count(days_to_close) FILTER (WHERE is_won) AS won_days_n,
           count(*) FILTER (WHERE deal_size_category = 'Large') AS large_deals,
           count(*) FILTER (WHERE deal_size_category = 'Medium') AS medium_deals,
           count(*) FILTER (WHERE deal_size_category = 'Small') AS small_deals
    FROM sales_fact
    WHERE deal_close_quarter IS NOT NULL
    GROUP BY deal_close_quarter, regional_office
),
quarterly_metrics AS (
    SELECT deal_close_quarter, regional_office, total_deals, won_deals, lost_deals,
           total_deals - won_deals - lost_deals AS open_deals,
           CAST(CAST((200 * 10 * won_deals + total_deals) // (2 * total_deals) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS win_rate_pct,
           CAST(total_revenue AS BIGINT) AS total_revenue,
           CAST(total_pipeline_value AS BIGINT) AS total_pipeline_value,
           CAST(sign(won_value_sum) * ((2 * abs(won_value_sum) + won_value_n) // (2 * nullif(won_value_n, 0))) AS BIGINT) AS avg_order_value,
           CAST(CAST(sign(won_days_sum) * ((20 * abs(won_days_sum) + won_days_n) // (2 * nullif(won_days_n, 0))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS avg_days_to_close_won,
           large_deals, medium_deals, small_deals
    FROM quarterly_sums
),
rep_sums AS (
    SELECT sales_agent, manager, regional_office,
           count(*) AS total_deals,
           count(*) FILTER (WHERE is_won) AS won_deals,
           count(*) FILTER (WHERE is_lost) AS lost_deals,
           sum(CASE WHEN is_won THEN close_value ELSE 0 END) AS total_revenue,
           sum(close_value) FILTER (WHERE is_won) AS won_value_sum,
           count(close_value) FILTER (WHERE is_won) AS won_value_n,
           sum(days_to_close) FILTER (WHERE is_won) AS won_days_sum,
           count(days_to_close) FILTER (WHERE is_won) AS won_days_n,
           sum(CASE WHEN NOT is_won AND NOT is_lost THEN list_price ELSE 0 END) AS open_pipeline_value
    FROM sales_fact
    GROUP BY sales_agent, manager, regional_office
),
rep_base AS (
    SELECT sales_agent, manager, regional_office, total_deals, won_deals, lost_deals,
           total_deals - won_deals - lost_deals AS open_deals,
           CAST(CAST((200 * 10 * won_deals + total_deals) // (2 * total_deals) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS win_rate_pct,
           CAST(total_revenue AS BIGINT) AS total_revenue,
           CAST(sign(won_value_sum) * ((2 * abs(won_value_sum) + won_value_n) // (2 * nullif(won_value_n, 0))) AS BIGINT) AS avg_order_value,
           CAST(CAST(sign(won_days_sum) * ((20 * abs(won_days_sum) + won_days_n) // (2 * nullif(won_days_n, 0))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS avg_days_to_close,
           CAST(open_pipeline_value AS BIGINT) AS open_pipeline_value
    FROM rep_sums
),
rep_cuts AS (
    SELECT CAST(round(CAST(quantile_cont(CAST(avg_days_to_close AS DOUBLE), 0.25) AS DECIMAL(24,6)), 1) AS DECIMAL(18,1)) AS p25,
           CAST(round(CAST(quantile_cont(CAST(avg_days_to_close AS DOUBLE), 0.75) AS DECIMAL(24,6)), 1) AS DECIMAL(18,1)) AS p75,
           CAST(round(CAST(quantile_cont(CAST(avg_days_to_close AS DOUBLE), 0.90) AS DECIMAL(24,6)), 1) AS DECIMAL(18,1)) AS p90,
           CAST(CAST(sign(sum(avg_days_to_close * 10)) * ((2 * abs(sum(CAST(avg_days_to_close * 10 AS BIGINT))) * 10 + 10 * count(avg_days_to_close))
                 // (2 * 10 * nullif(count(avg_days_to_close), 0))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS mean_days
    FROM rep_base
),
rate_cuts AS (
    SELECT CAST(round(CAST(quantile_cont(CAST(win_rate_pct AS DOUBLE), 0.75) AS DECIMAL(24,6)), 1) AS DECIMAL(18,1)) AS p75_win_rate,
           CAST(round(CAST(quantile_cont(CAST(win_rate_pct AS DOUBLE), 0.50) AS DECIMAL(24,6)), 1) AS DECIMAL(18,1)) AS p50_win_rate,
           CAST(CAST(sign(sum(win_rate_pct)) * ((2 * abs(sum(CAST(win_rate_pct * 10 AS BIGINT))) * 10 + 10 * count(win_rate_pct))
                 // (2 * 10 * nullif(count(win_rate_pct), 0))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS mean_win_rate
    FROM rep_base
),
rep_performance AS (
    SELECT r.*,
           c.p25 AS threshold_fast_closer, c.p75 AS threshold_slow_closer,
           c.p90 AS threshold_needs_coaching, c.mean_days AS threshold_mean_days,
           CASE WHEN r.win_rate_pct >= w.p75_win_rate THEN 'Green'
                WHEN r.win_rate_pct >= w.p50_win_rate THEN 'Yellow' ELSE 'Red' END AS g4g_status,
           CASE WHEN r.avg_days_to_close IS NULL THEN 'No Closed Deals'
                WHEN r.avg_days_to_close < c.p25 THEN 'Fast Closer'
                WHEN r.avg_days_to_close BETWEEN c.p25 AND c.p75 THEN 'Average'
                WHEN r.avg_days_to_close BETWEEN c.p75 AND c.p90 THEN 'Slow Closer'
                ELSE 'Needs Coaching' END AS closing_speed
    FROM rep_base r, rep_cuts c, rate_cuts w
),
quarter_region_benchmark AS (
    SELECT deal_close_quarter, regional_office, total_deals, win_rate_pct,
           CAST(CAST(((2 * sum(CAST(win_rate_pct * 10 AS BIGINT)) OVER q) + count(*) OVER q)
                // (2 * count(*) OVER q) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS avg_win_rate_for_quarter,
           CAST(CAST(sign(CAST(win_rate_pct * 10 AS BIGINT) * count(*) OVER q - sum(CAST(win_rate_pct * 10 AS BIGINT)) OVER q)
                * ((2 * abs(CAST(win_rate_pct * 10 AS BIGINT) * count(*) OVER q - sum(CAST(win_rate_pct * 10 AS BIGINT)) OVER q) + count(*) OVER q)
                   // (2 * count(*) OVER q)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,1)) AS variance_from_quarter_avg,
           CAST(rank() OVER (PARTITION BY deal_close_quarter ORDER BY win_rate_pct DESC) AS BIGINT) AS rank_in_quarter
    FROM quarterly_metrics
    WINDOW q AS (PARTITION BY deal_close_quarter)
)
