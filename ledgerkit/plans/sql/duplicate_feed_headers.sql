-- Headers with earlier headers of the same raw (file, vendor, invoice); nulls equal.
SELECT source_file, line_no, vendor_code, invoice_nbr, earlier_copies
FROM (
  SELECT h.source_file, h.line_no, h.vendor_code, h.invoice_nbr,
    (SELECT count(*) FROM voucher_feed p
      WHERE p.record_type IN ('A', 'T') AND p.source_file = h.source_file
        AND p.vendor_code IS NOT DISTINCT FROM h.vendor_code
        AND p.invoice_nbr IS NOT DISTINCT FROM h.invoice_nbr
        AND p.line_no < h.line_no) AS earlier_copies
  FROM voucher_feed h WHERE h.record_type IN ('A', 'T')
)
WHERE earlier_copies > 0
