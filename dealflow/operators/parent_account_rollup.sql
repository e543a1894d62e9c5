WITH RECURSIVE links AS (
    SELECT a.account_key, p.account_key AS parent_key
    FROM dim_accounts a LEFT JOIN dim_accounts p ON lower(a.subsidiary_of) = p.account_key
), walk(start_key, cur, depth, path, looped) AS (
    SELECT account_key, account_key, 0, [account_key], false FROM links
    UNION ALL
    SELECT w.start_key, l.parent_key, w.depth + 1, list_append(w.path, l.parent_key),
           list_contains(w.path, l.parent_key)
    FROM walk w JOIN links l ON l.account_key = w.cur
    WHERE l.parent_key IS NOT NULL AND NOT w.looped
), ends AS (
    SELECT start_key, bool_or(looped) AS in_cycle, arg_max(cur, depth) AS top FROM walk GROUP BY start_key
), members AS (
    SELECT start_key AS account_key, top AS ultimate_parent FROM ends WHERE NOT in_cycle
), per_account AS (
    SELECT lower(account) AS account_key, count(*) AS deals, count(*) FILTER (WHERE is_won) AS wins,
           sum(close_value) FILTER (WHERE is_won) AS revenue
    FROM sales_fact WHERE account IS NOT NULL GROUP BY 1
)
SELECT ultimate_parent, count(*) AS member_accounts,
       CAST(coalesce(sum(deals), 0) AS BIGINT) AS total_deals,
       CAST(coalesce(sum(wins), 0) AS BIGINT) AS won_deals,
       CAST(coalesce(sum(revenue), 0) AS BIGINT) AS total_revenue
FROM members m LEFT JOIN per_account p ON m.account_key = p.account_key
GROUP BY ultimate_parent
