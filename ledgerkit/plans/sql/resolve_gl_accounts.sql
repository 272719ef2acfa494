-- Account id of each G line's number: ids 0-24 numbered 5000-000 to 5024-000.
WITH chart AS (SELECT i AS account_id, CAST(5000 + i AS VARCHAR) || '-000' AS account_nbr FROM range(25) t(i))
SELECT g.source_file, g.line_no, c.account_id, c.account_id IS NOT NULL AS known
FROM voucher_feed g LEFT JOIN chart c ON c.account_nbr = rtrim(g.gl_dist_acct)
WHERE g.record_type = 'G'
