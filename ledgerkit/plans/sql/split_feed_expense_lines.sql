-- Expense records with nulls as ''.
SELECT source_file, line_no, coalesce(vendor_code, '') AS vendor_code, coalesce(invoice_nbr, '') AS invoice_nbr, coalesce(exp_client, '') AS exp_client, coalesce(exp_matter, '') AS exp_matter, coalesce(exp_code, '') AS exp_code, coalesce(exp_task_code, '') AS exp_task_code, coalesce(exp_units, '') AS exp_units, coalesce(exp_amount, '') AS exp_amount, coalesce(exp_narrative, '') AS exp_narrative, coalesce(exp_bill_note, '') AS exp_bill_note
FROM voucher_feed WHERE record_type = 'E'
