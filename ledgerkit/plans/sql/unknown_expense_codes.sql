-- Expense lines of A vouchers with an unknown or blank expense code.
SELECT d.source_file, d.line_no, d.exp_code
FROM voucher_feed d
WHERE d.record_type = 'E'
  AND EXISTS (SELECT 1 FROM voucher_feed h WHERE h.record_type = 'A' AND h.source_file = d.source_file
                AND h.vendor_code = d.vendor_code AND h.invoice_nbr = d.invoice_nbr)
  AND coalesce(upper(rtrim(d.exp_code)) NOT IN ('E0', 'E1', 'E2', 'E3', 'E4'), true)
