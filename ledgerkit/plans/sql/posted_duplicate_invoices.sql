-- Headers already on file with the same vendor, invoice number and date.
WITH vendors AS (
  SELECT * FROM (
    SELECT v.*, upper(right('000000000000' || rtrim(vendor_code), 12)) AS vkey,
           row_number() OVER (PARTITION BY upper(right('000000000000' || rtrim(vendor_code), 12)) ORDER BY vendor_id) AS rn
    FROM ap_vendor v WHERE NOT (vendor_code IS NULL OR vendor_code = '')) WHERE rn = 1
),
hdr AS (
  SELECT h.source_file, h.line_no, v.vendor_id, h.invoice_nbr, (CASE WHEN regexp_full_match(h.invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(h.invoice_date, '/')[3] AS INTEGER), CAST(string_split(h.invoice_date, '/')[1] AS INTEGER), CAST(string_split(h.invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(h.invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(h.invoice_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(h.invoice_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(h.invoice_date, '/')[3] AS INTEGER) END, CAST(string_split(h.invoice_date, '/')[1] AS INTEGER), CAST(string_split(h.invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(h.invoice_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(h.invoice_date, '-')[1] AS INTEGER), CAST(string_split(h.invoice_date, '-')[2] AS INTEGER), CAST(string_split(h.invoice_date, '-')[3] AS INTEGER))) END) AS invoice_date
  FROM voucher_feed h JOIN vendors v ON v.vkey = (CASE WHEN (h.vendor_code IS NULL OR h.vendor_code = '') THEN NULL ELSE upper(right('000000000000' || rtrim(h.vendor_code), 12)) END)
  WHERE h.record_type IN ('A', 'T')
),
dups AS (
  SELECT h.source_file, h.line_no, h.vendor_id, h.invoice_nbr, h.invoice_date, count(*) AS on_file
  FROM hdr h JOIN posted_voucher p
    ON p.vendor_id = h.vendor_id AND upper(rtrim(p.invoice_nbr)) = upper(rtrim(h.invoice_nbr))
   AND p.invoice_date = h.invoice_date
  WHERE h.invoice_date IS NOT NULL
  GROUP BY ALL
)
SELECT source_file, line_no, vendor_id, invoice_nbr, invoice_date, on_file FROM dups
