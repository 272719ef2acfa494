-- Header records, nulls as '' and a null non-discount amount as '0'.
SELECT source_file, line_no, coalesce(record_type, '') AS record_type, coalesce(voucher_date, '') AS voucher_date, coalesce(vendor_code, '') AS vendor_code, coalesce(po_nbr, '') AS po_nbr, coalesce(invoice_nbr, '') AS invoice_nbr, coalesce(invoice_date, '') AS invoice_date, coalesce(due_date, '') AS due_date, coalesce(discount_date, '') AS discount_date, coalesce(invoice_amt, '') AS invoice_amt, coalesce(non_disc_amt, '0') AS non_disc_amt, coalesce(vch_reference, '') AS vch_reference, coalesce(separate_check, '') AS separate_check, coalesce(ap_acct, '') AS ap_acct, coalesce(trust_bank, '') AS trust_bank, coalesce(exp_client, '') AS exp_client, coalesce(exp_matter, '') AS exp_matter
FROM voucher_feed WHERE record_type IN ('A', 'T')
