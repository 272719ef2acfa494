-- Row-level format failures V2-V13 of the invoice feed, one row per row and rule.
WITH checks AS (
  SELECT source_file, line_no, [
    CASE WHEN (vendor_code IS NULL OR vendor_code = '') OR (invoice_nbr IS NULL OR invoice_nbr = '') THEN 'V2' END,
    CASE WHEN record_type IS NULL OR record_type NOT IN ('A', 'T', 'G', 'E') THEN 'V3' END,
    CASE WHEN record_type IN ('A', 'T') AND NOT (((CASE WHEN regexp_full_match(voucher_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(voucher_date, '/')[3] AS INTEGER), CAST(string_split(voucher_date, '/')[1] AS INTEGER), CAST(string_split(voucher_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(voucher_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(voucher_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(voucher_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(voucher_date, '/')[3] AS INTEGER) END, CAST(string_split(voucher_date, '/')[1] AS INTEGER), CAST(string_split(voucher_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(voucher_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(voucher_date, '-')[1] AS INTEGER), CAST(string_split(voucher_date, '-')[2] AS INTEGER), CAST(string_split(voucher_date, '-')[3] AS INTEGER))) END) IS NOT NULL) AND ((CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(invoice_date, '/')[3] AS INTEGER), CAST(string_split(invoice_date, '/')[1] AS INTEGER), CAST(string_split(invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(invoice_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(invoice_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(invoice_date, '/')[3] AS INTEGER) END, CAST(string_split(invoice_date, '/')[1] AS INTEGER), CAST(string_split(invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(invoice_date, '-')[1] AS INTEGER), CAST(string_split(invoice_date, '-')[2] AS INTEGER), CAST(string_split(invoice_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) THEN 'V4' END,
    CASE WHEN record_type IN ('A', 'T') AND length(po_nbr) > 20 THEN 'V5' END,
    CASE WHEN record_type IN ('A', 'T') AND NOT (due_date IS NULL OR due_date = '') AND NOT ((CASE WHEN regexp_full_match(due_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(due_date, '/')[3] AS INTEGER), CAST(string_split(due_date, '/')[1] AS INTEGER), CAST(string_split(due_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(due_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(due_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(due_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(due_date, '/')[3] AS INTEGER) END, CAST(string_split(due_date, '/')[1] AS INTEGER), CAST(string_split(due_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(due_date, '-')[1] AS INTEGER), CAST(string_split(due_date, '-')[2] AS INTEGER), CAST(string_split(due_date, '-')[3] AS INTEGER))) END) IS NOT NULL) THEN 'V6' END,
    CASE WHEN record_type = 'A' AND ((NOT (discount_date IS NULL OR discount_date = '') AND NOT ((CASE WHEN regexp_full_match(discount_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(discount_date, '/')[3] AS INTEGER), CAST(string_split(discount_date, '/')[1] AS INTEGER), CAST(string_split(discount_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(discount_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(discount_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(discount_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(discount_date, '/')[3] AS INTEGER) END, CAST(string_split(discount_date, '/')[1] AS INTEGER), CAST(string_split(discount_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(discount_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(discount_date, '-')[1] AS INTEGER), CAST(string_split(discount_date, '-')[2] AS INTEGER), CAST(string_split(discount_date, '-')[3] AS INTEGER))) END) IS NOT NULL))
                                  OR (NOT (non_disc_amt IS NULL OR non_disc_amt = '') AND NOT coalesce(regexp_full_match(non_disc_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(non_disc_amt) AS DECIMAL(19,4)) IS NOT NULL, false))) THEN 'V7' END,
    CASE WHEN record_type IN ('A', 'T') AND NOT coalesce(regexp_full_match(invoice_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) IS NOT NULL, false) THEN 'V8' END,
    CASE WHEN record_type IN ('A', 'T') AND (vch_reference IS NULL OR vch_reference = '') THEN 'V9' END,
    CASE WHEN record_type IN ('T', 'E') AND ((exp_client IS NULL OR exp_client = '') OR (exp_matter IS NULL OR exp_matter = '')) THEN 'V10' END,
    CASE WHEN record_type = 'G' AND ((gl_dist_acct IS NULL OR gl_dist_acct = '') OR NOT coalesce(regexp_full_match(gl_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(gl_amt) AS DECIMAL(19,4)) IS NOT NULL, false)) THEN 'V11' END,
    CASE WHEN record_type = 'E' AND ((exp_code IS NULL OR exp_code = '') OR NOT coalesce(regexp_full_match(exp_units, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(exp_units) AS DECIMAL(19,4)) IS NOT NULL, false)
                                  OR (NOT (exp_amount IS NULL OR exp_amount = '') AND NOT coalesce(regexp_full_match(exp_amount, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(exp_amount) AS DECIMAL(19,4)) IS NOT NULL, false))) THEN 'V12' END,
    CASE WHEN record_type = 'E' AND length(exp_bill_note) > 60 THEN 'V13' END
  ] AS rules
  FROM voucher_feed
)
SELECT source_file, line_no, rule
FROM (SELECT source_file, line_no, unnest(rules) AS rule FROM checks)
WHERE rule IS NOT NULL
