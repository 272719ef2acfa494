-- Posted vouchers numbered like an earlier one of the same vendor and date, with a suffix.
WITH copies AS (
  SELECT *, upper(rtrim(regexp_extract(rtrim(invoice_nbr), '(?s)^(.*)_[1-9][0-9]*$', 1))) AS stem
  FROM posted_voucher WHERE regexp_matches(rtrim(invoice_nbr), '(?s)^(.*)_[1-9][0-9]*$')
)
SELECT c.voucher_nbr, c.vendor_id, c.invoice_nbr, c.invoice_date, c.invoice_amount, c.posted_on,
       list_sort(list(o.voucher_nbr)) AS originals, bool_or(o.invoice_amount = c.invoice_amount) AS same_amount
FROM copies c JOIN posted_voucher o
  ON o.vendor_id = c.vendor_id AND o.invoice_date = c.invoice_date AND o.voucher_nbr < c.voucher_nbr
 AND upper(rtrim(left(o.invoice_nbr, 18))) = c.stem
GROUP BY ALL
