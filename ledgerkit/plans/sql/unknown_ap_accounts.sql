-- A headers naming an A/P account other than AP1 and AP2.
SELECT source_file, line_no, ap_acct
FROM voucher_feed
WHERE record_type = 'A' AND NOT (ap_acct IS NULL OR ap_acct = '') AND upper(rtrim(ap_acct)) NOT IN ('AP1', 'AP2')
