-- G and E lines with no A or T header of exactly the same vendor and invoice in their file.
SELECT d.source_file, d.line_no, d.record_type
FROM voucher_feed d
WHERE d.record_type IN ('G', 'E')
  AND NOT EXISTS (
    SELECT 1 FROM voucher_feed h
    WHERE h.record_type IN ('A', 'T') AND h.source_file = d.source_file
      AND h.vendor_code = d.vendor_code AND h.invoice_nbr = d.invoice_nbr)
