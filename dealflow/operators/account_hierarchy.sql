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
    SELECT start_key, bool_or(looped) AS in_cycle, max(depth) AS depth, arg_max(cur, depth) AS top
    FROM walk GROUP BY start_key
)
SELECT start_key AS account_key,
       CASE WHEN in_cycle THEN NULL ELSE top END AS ultimate_parent,
       CAST(CASE WHEN in_cycle THEN NULL ELSE depth END AS BIGINT) AS depth,
       in_cycle
FROM ends
