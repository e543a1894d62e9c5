SELECT lower(account) AS account_key, count(*) AS est_rows
FROM sales_fact WHERE account IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sales_fact)
