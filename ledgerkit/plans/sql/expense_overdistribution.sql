-- A vouchers whose given expense amounts exceed the invoice.
WITH headers AS (
  SELECT source_file, line_no, vendor_code, invoice_nbr, (CASE WHEN coalesce(regexp_full_match(invoice_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) IS NOT NULL, false) THEN TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) END) AS invoice_amount
  FROM voucher_feed WHERE record_type = 'A'
),
totals AS (
  SELECT h.source_file, h.line_no, h.invoice_amount,
    CAST(coalesce((SELECT sum((CASE WHEN coalesce(regexp_full_match(d.exp_amount, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(d.exp_amount) AS DECIMAL(19,4)) IS NOT NULL, false) THEN TRY_CAST(trim(d.exp_amount) AS DECIMAL(19,4)) END)) FROM voucher_feed d
      WHERE d.record_type = 'E' AND d.source_file = h.source_file
        AND d.vendor_code = h.vendor_code AND d.invoice_nbr = h.invoice_nbr), 0) AS DECIMAL(19,4)) AS expense_total
  FROM headers h WHERE h.invoice_amount IS NOT NULL
)
SELECT source_file, line_no, invoice_amount, expense_total
FROM totals
WHERE (invoice_amount > 0 AND expense_total > invoice_amount) OR (invoice_amount < 0 AND expense_total < invoice_amount)
