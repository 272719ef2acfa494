-- G/L records with nulls as ''.
SELECT source_file, line_no, coalesce(vendor_code, '') AS vendor_code, coalesce(invoice_nbr, '') AS invoice_nbr, coalesce(gl_dist_acct, '') AS gl_dist_acct, coalesce(gl_amt, '') AS gl_amt
FROM voucher_feed WHERE record_type = 'G'
