-- Posted vouchers repeating one vendor, invoice key and date.
SELECT vendor_id, upper(rtrim(invoice_nbr)) AS invoice_key, invoice_date, count(*) AS n_rows,
       list_sort(list(voucher_nbr)) AS voucher_nbrs
FROM posted_voucher GROUP BY 1, 2, 3 HAVING count(*) >= 2
