-- Due and discount dates of headers with a known vendor and a valid invoice date.
WITH vendors AS (
  SELECT * FROM (
    SELECT v.*, upper(right('000000000000' || rtrim(vendor_code), 12)) AS vkey,
           row_number() OVER (PARTITION BY upper(right('000000000000' || rtrim(vendor_code), 12)) ORDER BY vendor_id) AS rn
    FROM ap_vendor v WHERE NOT (vendor_code IS NULL OR vendor_code = '')) WHERE rn = 1
),
h AS (
  SELECT f.source_file, f.line_no, f.record_type, (CASE WHEN regexp_full_match(f.invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(f.invoice_date, '/')[3] AS INTEGER), CAST(string_split(f.invoice_date, '/')[1] AS INTEGER), CAST(string_split(f.invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(f.invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(f.invoice_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(f.invoice_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(f.invoice_date, '/')[3] AS INTEGER) END, CAST(string_split(f.invoice_date, '/')[1] AS INTEGER), CAST(string_split(f.invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(f.invoice_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(f.invoice_date, '-')[1] AS INTEGER), CAST(string_split(f.invoice_date, '-')[2] AS INTEGER), CAST(string_split(f.invoice_date, '-')[3] AS INTEGER))) END) AS invoice_date,
    f.due_date AS due_text, f.discount_date AS discount_text, coalesce(v.due_days, 0) AS due_days
  FROM voucher_feed f JOIN vendors v ON v.vkey = (CASE WHEN (f.vendor_code IS NULL OR f.vendor_code = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.vendor_code), 12)) END)
  WHERE f.record_type IN ('A', 'T')
)
SELECT source_file, line_no, invoice_date,
  CASE WHEN (due_text IS NULL OR due_text = '') THEN CAST(invoice_date + due_days AS DATE) ELSE (CASE WHEN regexp_full_match(due_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(due_text, '/')[3] AS INTEGER), CAST(string_split(due_text, '/')[1] AS INTEGER), CAST(string_split(due_text, '/')[2] AS INTEGER))) WHEN regexp_full_match(due_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(due_text, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(due_text, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(due_text, '/')[3] AS INTEGER) END, CAST(string_split(due_text, '/')[1] AS INTEGER), CAST(string_split(due_text, '/')[2] AS INTEGER))) WHEN regexp_full_match(due_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(due_text, '-')[1] AS INTEGER), CAST(string_split(due_text, '-')[2] AS INTEGER), CAST(string_split(due_text, '-')[3] AS INTEGER))) END) END AS due_date,
  CASE WHEN record_type = 'T' THEN DATE '1900-01-01'
       WHEN (discount_text IS NULL OR discount_text = '') THEN CAST(invoice_date + due_days AS DATE)
       ELSE (CASE WHEN regexp_full_match(discount_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(discount_text, '/')[3] AS INTEGER), CAST(string_split(discount_text, '/')[1] AS INTEGER), CAST(string_split(discount_text, '/')[2] AS INTEGER))) WHEN regexp_full_match(discount_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(discount_text, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(discount_text, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(discount_text, '/')[3] AS INTEGER) END, CAST(string_split(discount_text, '/')[1] AS INTEGER), CAST(string_split(discount_text, '/')[2] AS INTEGER))) WHEN regexp_full_match(discount_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(discount_text, '-')[1] AS INTEGER), CAST(string_split(discount_text, '-')[2] AS INTEGER), CAST(string_split(discount_text, '-')[3] AS INTEGER))) END) END AS discount_date
FROM h WHERE invoice_date IS NOT NULL
