-- Renamed invoice numbers past 20 characters or shared within a vendor and date.
WITH r AS (
  SELECT x.*, d.invoice_date FROM (WITH vendors AS (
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
),
used AS (
  SELECT d.source_file, d.line_no,
    TRY_CAST(substring(upper(rtrim(p.invoice_nbr)), length(upper(substring(d.invoice_nbr, 1, 18))) + 2) AS BIGINT) AS n
  FROM dups d JOIN posted_voucher p ON p.vendor_id = d.vendor_id AND p.invoice_date = d.invoice_date
  WHERE starts_with(upper(rtrim(p.invoice_nbr)), upper(substring(d.invoice_nbr, 1, 18)) || '_')
    AND regexp_full_match(substring(upper(rtrim(p.invoice_nbr)), length(upper(substring(d.invoice_nbr, 1, 18))) + 2), '[1-9][0-9]*')
),
free AS (
  SELECT d.source_file, d.line_no,
    (SELECT min(k) FROM range(1, 100000) r(k)
      WHERE k NOT IN (SELECT n FROM used u WHERE u.source_file = d.source_file AND u.line_no = d.line_no AND n IS NOT NULL)) AS k
  FROM dups d
)
SELECT d.source_file, d.line_no, d.vendor_id, d.invoice_nbr,
  substring(d.invoice_nbr, 1, 18) || '_' || CAST(f.k AS VARCHAR) AS new_invoice_nbr
FROM dups d JOIN free f ON f.source_file = d.source_file AND f.line_no = d.line_no) x
  JOIN (WITH vendors AS (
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
SELECT source_file, line_no, vendor_id, invoice_nbr, invoice_date, on_file FROM dups) d ON d.source_file = x.source_file AND d.line_no = x.line_no
)
SELECT source_file, line_no, 'too_long' AS warning, new_invoice_nbr FROM r WHERE length(new_invoice_nbr) > 20
UNION ALL
SELECT a.source_file, a.line_no, 'collision', a.new_invoice_nbr FROM r a
WHERE EXISTS (SELECT 1 FROM r b WHERE b.vendor_id = a.vendor_id AND b.invoice_date = a.invoice_date
                AND upper(rtrim(b.new_invoice_nbr)) = upper(rtrim(a.new_invoice_nbr))
                AND NOT (b.source_file = a.source_file AND b.line_no = a.line_no))
