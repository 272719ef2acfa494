-- Voucher rows of accepted A vouchers with terms, dates and accounts filled in.
WITH stage1 AS (
  SELECT source_file, line_no, rule FROM (WITH checks AS (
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
WHERE rule IS NOT NULL)
  UNION ALL
  SELECT source_file, line_no, 'V14' FROM (SELECT source_file, line_no, ap_acct
FROM voucher_feed
WHERE record_type = 'A' AND NOT (ap_acct IS NULL OR ap_acct = '') AND upper(rtrim(ap_acct)) NOT IN ('AP1', 'AP2'))
),
clean_files AS (
  SELECT DISTINCT source_file FROM voucher_feed WHERE source_file NOT IN (SELECT source_file FROM stage1)
),
stage2 AS (
  SELECT source_file, line_no, 'V15' AS rule FROM (SELECT source_file, line_no, vendor_code, invoice_nbr, earlier_copies
FROM (
  SELECT h.source_file, h.line_no, h.vendor_code, h.invoice_nbr,
    (SELECT count(*) FROM voucher_feed p
      WHERE p.record_type IN ('A', 'T') AND p.source_file = h.source_file
        AND p.vendor_code IS NOT DISTINCT FROM h.vendor_code
        AND p.invoice_nbr IS NOT DISTINCT FROM h.invoice_nbr
        AND p.line_no < h.line_no) AS earlier_copies
  FROM voucher_feed h WHERE h.record_type IN ('A', 'T')
)
WHERE earlier_copies > 0)
  UNION ALL SELECT source_file, line_no, 'V16' FROM (SELECT d.source_file, d.line_no, d.record_type
FROM voucher_feed d
WHERE d.record_type IN ('G', 'E')
  AND NOT EXISTS (
    SELECT 1 FROM voucher_feed h
    WHERE h.record_type IN ('A', 'T') AND h.source_file = d.source_file
      AND h.vendor_code = d.vendor_code AND h.invoice_nbr = d.invoice_nbr))
  UNION ALL SELECT source_file, line_no, 'V17' FROM (WITH headers AS (
  SELECT source_file, line_no, vendor_code, invoice_nbr, (CASE WHEN coalesce(regexp_full_match(invoice_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) IS NOT NULL, false) THEN TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) END) AS invoice_amount
  FROM voucher_feed WHERE record_type = 'A'
),
totals AS (
  SELECT h.source_file, h.line_no, h.invoice_amount,
    CAST(coalesce((SELECT sum((CASE WHEN coalesce(regexp_full_match(d.gl_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(d.gl_amt) AS DECIMAL(19,4)) IS NOT NULL, false) THEN TRY_CAST(trim(d.gl_amt) AS DECIMAL(19,4)) END)) FROM voucher_feed d
      WHERE d.record_type = 'G' AND d.source_file = h.source_file
        AND d.vendor_code = h.vendor_code AND d.invoice_nbr = h.invoice_nbr), 0) AS DECIMAL(19,4)) AS gl_total
  FROM headers h WHERE h.invoice_amount IS NOT NULL
)
SELECT source_file, line_no, invoice_amount, gl_total
FROM totals
WHERE (invoice_amount > 0 AND gl_total > invoice_amount) OR (invoice_amount < 0 AND gl_total < invoice_amount))
),
file_failures AS (
  SELECT * FROM stage1
  UNION ALL SELECT * FROM stage2 WHERE source_file IN (SELECT source_file FROM clean_files)
),
file_warnings AS (
  SELECT source_file, line_no, 'V18' AS rule FROM (WITH headers AS (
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
WHERE (invoice_amount > 0 AND expense_total > invoice_amount) OR (invoice_amount < 0 AND expense_total < invoice_amount))
  WHERE source_file IN (SELECT source_file FROM clean_files)
),
gate AS (
  SELECT f.source_file, count(*) AS records, count(*) FILTER (WHERE f.record_type IN ('A', 'T')) AS headers,
    coalesce((SELECT list(DISTINCT x.rule ORDER BY CAST(substring(x.rule, 2) AS INTEGER))
              FROM file_failures x WHERE x.source_file = f.source_file), []) AS failed_rules,
    coalesce((SELECT count(*) FROM file_warnings w WHERE w.source_file = f.source_file), 0) AS warnings
  FROM voucher_feed f GROUP BY f.source_file
),
valid_files AS (SELECT source_file FROM gate WHERE len(failed_rules) = 0),
reasons AS (
  SELECT h.source_file, h.line_no, 'V19' AS rule FROM voucher_feed h
  WHERE h.record_type IN ('A', 'T') AND NOT EXISTS (
    SELECT 1 FROM ap_vendor v WHERE NOT (v.vendor_code IS NULL OR v.vendor_code = '') AND NOT (h.vendor_code IS NULL OR h.vendor_code = '')
      AND upper(right('000000000000' || rtrim(v.vendor_code), 12)) = upper(right('000000000000' || rtrim(h.vendor_code), 12)))
  UNION ALL SELECT source_file, line_no, 'V20' FROM (WITH vendors AS (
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
SELECT source_file, line_no, vendor_id, invoice_nbr, invoice_date, on_file FROM dups)
  UNION ALL SELECT source_file, line_no, rule FROM (WITH checks AS (
  SELECT source_file, line_no, [
    CASE WHEN NOT coalesce(regexp_full_match(invoice_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) IS NOT NULL, false) OR (NOT (non_disc_amt IS NULL OR non_disc_amt = '') AND NOT coalesce(regexp_full_match(non_disc_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(non_disc_amt) AS DECIMAL(19,4)) IS NOT NULL, false)) THEN 'V21' END,
    CASE WHEN (vch_reference IS NULL OR vch_reference = '') THEN 'V22' END,
    CASE WHEN NOT ((CASE WHEN regexp_full_match(voucher_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(voucher_date, '/')[3] AS INTEGER), CAST(string_split(voucher_date, '/')[1] AS INTEGER), CAST(string_split(voucher_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(voucher_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(voucher_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(voucher_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(voucher_date, '/')[3] AS INTEGER) END, CAST(string_split(voucher_date, '/')[1] AS INTEGER), CAST(string_split(voucher_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(voucher_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(voucher_date, '-')[1] AS INTEGER), CAST(string_split(voucher_date, '-')[2] AS INTEGER), CAST(string_split(voucher_date, '-')[3] AS INTEGER))) END) IS NOT NULL) OR NOT ((CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(invoice_date, '/')[3] AS INTEGER), CAST(string_split(invoice_date, '/')[1] AS INTEGER), CAST(string_split(invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(invoice_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(invoice_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(invoice_date, '/')[3] AS INTEGER) END, CAST(string_split(invoice_date, '/')[1] AS INTEGER), CAST(string_split(invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(invoice_date, '-')[1] AS INTEGER), CAST(string_split(invoice_date, '-')[2] AS INTEGER), CAST(string_split(invoice_date, '-')[3] AS INTEGER))) END) IS NOT NULL)
           OR (NOT (due_date IS NULL OR due_date = '') AND NOT ((CASE WHEN regexp_full_match(due_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(due_date, '/')[3] AS INTEGER), CAST(string_split(due_date, '/')[1] AS INTEGER), CAST(string_split(due_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(due_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(due_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(due_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(due_date, '/')[3] AS INTEGER) END, CAST(string_split(due_date, '/')[1] AS INTEGER), CAST(string_split(due_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(due_date, '-')[1] AS INTEGER), CAST(string_split(due_date, '-')[2] AS INTEGER), CAST(string_split(due_date, '-')[3] AS INTEGER))) END) IS NOT NULL))
           OR (NOT (discount_date IS NULL OR discount_date = '') AND NOT ((CASE WHEN regexp_full_match(discount_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(discount_date, '/')[3] AS INTEGER), CAST(string_split(discount_date, '/')[1] AS INTEGER), CAST(string_split(discount_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(discount_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(discount_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(discount_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(discount_date, '/')[3] AS INTEGER) END, CAST(string_split(discount_date, '/')[1] AS INTEGER), CAST(string_split(discount_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(discount_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(discount_date, '-')[1] AS INTEGER), CAST(string_split(discount_date, '-')[2] AS INTEGER), CAST(string_split(discount_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) THEN 'V23' END
  ] AS rules
  FROM voucher_feed WHERE record_type IN ('A', 'T')
)
SELECT source_file, line_no, rule
FROM (SELECT source_file, line_no, unnest(rules) AS rule FROM checks)
WHERE rule IS NOT NULL)
  UNION ALL SELECT source_file, line_no, 'V24' FROM (WITH clients AS (
  SELECT client_id, ckey FROM (
    SELECT client_id, upper(right('000000000000' || rtrim(client_code), 12)) AS ckey,
           row_number() OVER (PARTITION BY upper(right('000000000000' || rtrim(client_code), 12)) ORDER BY client_id) AS rn
    FROM client WHERE NOT (client_code IS NULL OR client_code = '')) WHERE rn = 1
),
matters AS (
  SELECT * FROM (
    SELECT m.*, upper(right('000000000000' || rtrim(matter_code), 12)) AS mkey,
           row_number() OVER (PARTITION BY client_id, upper(right('000000000000' || rtrim(matter_code), 12)) ORDER BY matter_id) AS rn
    FROM matter m WHERE NOT (matter_code IS NULL OR matter_code = '')) WHERE rn = 1
),
resolved AS (
  SELECT f.*, c.client_id, m.matter_id, m.status AS matter_status, m.lock_level, m.expense_schedule, m.trust_accounts
  FROM voucher_feed f
  LEFT JOIN clients c ON c.ckey = (CASE WHEN (f.exp_client IS NULL OR f.exp_client = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_client), 12)) END)
  LEFT JOIN matters m ON m.client_id = c.client_id AND m.mkey = (CASE WHEN (f.exp_matter IS NULL OR f.exp_matter = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_matter), 12)) END)
)
SELECT source_file, line_no, record_type, client_id, matter_id, client_id IS NOT NULL AS client_known, matter_id IS NOT NULL AS matter_known
FROM resolved WHERE record_type IN ('T', 'E')) WHERE record_type = 'T' AND NOT matter_known
  UNION ALL SELECT source_file, line_no, 'V25' FROM (WITH clients AS (
  SELECT client_id, ckey FROM (
    SELECT client_id, upper(right('000000000000' || rtrim(client_code), 12)) AS ckey,
           row_number() OVER (PARTITION BY upper(right('000000000000' || rtrim(client_code), 12)) ORDER BY client_id) AS rn
    FROM client WHERE NOT (client_code IS NULL OR client_code = '')) WHERE rn = 1
),
matters AS (
  SELECT * FROM (
    SELECT m.*, upper(right('000000000000' || rtrim(matter_code), 12)) AS mkey,
           row_number() OVER (PARTITION BY client_id, upper(right('000000000000' || rtrim(matter_code), 12)) ORDER BY matter_id) AS rn
    FROM matter m WHERE NOT (matter_code IS NULL OR matter_code = '')) WHERE rn = 1
),
resolved AS (
  SELECT f.*, c.client_id, m.matter_id, m.status AS matter_status, m.lock_level, m.expense_schedule, m.trust_accounts
  FROM voucher_feed f
  LEFT JOIN clients c ON c.ckey = (CASE WHEN (f.exp_client IS NULL OR f.exp_client = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_client), 12)) END)
  LEFT JOIN matters m ON m.client_id = c.client_id AND m.mkey = (CASE WHEN (f.exp_matter IS NULL OR f.exp_matter = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_matter), 12)) END)
),
trust AS (SELECT *, (CASE WHEN coalesce(regexp_full_match(invoice_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) IS NOT NULL, false) THEN TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) END) AS invoice_amount FROM resolved WHERE record_type = 'T' AND matter_id IS NOT NULL),
accounts AS (
  SELECT t.source_file, t.line_no, a.acct.bank AS bank, a.acct.balance AS balance, a.pos
  FROM trust t, (SELECT unnest(t.trust_accounts) AS acct, generate_subscripts(t.trust_accounts, 1) AS pos) a
)
SELECT t.source_file, t.line_no, t.matter_id, t.trust_bank
FROM trust t
WHERE NOT (t.trust_bank IS NULL OR t.trust_bank = '')
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.source_file = t.source_file AND a.line_no = t.line_no
                    AND upper(rtrim(a.bank)) = upper(rtrim(t.trust_bank))))
  UNION ALL SELECT source_file, line_no, 'V26' FROM (WITH clients AS (
  SELECT client_id, ckey FROM (
    SELECT client_id, upper(right('000000000000' || rtrim(client_code), 12)) AS ckey,
           row_number() OVER (PARTITION BY upper(right('000000000000' || rtrim(client_code), 12)) ORDER BY client_id) AS rn
    FROM client WHERE NOT (client_code IS NULL OR client_code = '')) WHERE rn = 1
),
matters AS (
  SELECT * FROM (
    SELECT m.*, upper(right('000000000000' || rtrim(matter_code), 12)) AS mkey,
           row_number() OVER (PARTITION BY client_id, upper(right('000000000000' || rtrim(matter_code), 12)) ORDER BY matter_id) AS rn
    FROM matter m WHERE NOT (matter_code IS NULL OR matter_code = '')) WHERE rn = 1
),
resolved AS (
  SELECT f.*, c.client_id, m.matter_id, m.status AS matter_status, m.lock_level, m.expense_schedule, m.trust_accounts
  FROM voucher_feed f
  LEFT JOIN clients c ON c.ckey = (CASE WHEN (f.exp_client IS NULL OR f.exp_client = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_client), 12)) END)
  LEFT JOIN matters m ON m.client_id = c.client_id AND m.mkey = (CASE WHEN (f.exp_matter IS NULL OR f.exp_matter = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_matter), 12)) END)
),
trust AS (SELECT *, (CASE WHEN coalesce(regexp_full_match(invoice_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) IS NOT NULL, false) THEN TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) END) AS invoice_amount FROM resolved WHERE record_type = 'T' AND matter_id IS NOT NULL),
accounts AS (
  SELECT t.source_file, t.line_no, a.acct.bank AS bank, a.acct.balance AS balance, a.pos
  FROM trust t, (SELECT unnest(t.trust_accounts) AS acct, generate_subscripts(t.trust_accounts, 1) AS pos) a
),
named AS (
  SELECT t.source_file, t.line_no, t.matter_id, t.trust_bank, t.invoice_amount,
    coalesce((SELECT a.balance FROM accounts a WHERE a.source_file = t.source_file AND a.line_no = t.line_no
                AND upper(rtrim(a.bank)) = upper(rtrim(t.trust_bank)) ORDER BY a.pos LIMIT 1), 0) AS balance
  FROM trust t WHERE NOT (t.trust_bank IS NULL OR t.trust_bank = '') AND t.invoice_amount IS NOT NULL
)
SELECT source_file, line_no, matter_id, trust_bank, CAST(balance AS DECIMAL(19,4)) AS balance, invoice_amount
FROM named WHERE balance < invoice_amount)
  UNION ALL
  SELECT t.source_file, t.line_no, 'V27' FROM voucher_feed t
  WHERE t.record_type = 'T' AND (t.trust_bank IS NULL OR t.trust_bank = '')
    AND NOT EXISTS (SELECT 1 FROM (WITH clients AS (
  SELECT client_id, ckey FROM (
    SELECT client_id, upper(right('000000000000' || rtrim(client_code), 12)) AS ckey,
           row_number() OVER (PARTITION BY upper(right('000000000000' || rtrim(client_code), 12)) ORDER BY client_id) AS rn
    FROM client WHERE NOT (client_code IS NULL OR client_code = '')) WHERE rn = 1
),
matters AS (
  SELECT * FROM (
    SELECT m.*, upper(right('000000000000' || rtrim(matter_code), 12)) AS mkey,
           row_number() OVER (PARTITION BY client_id, upper(right('000000000000' || rtrim(matter_code), 12)) ORDER BY matter_id) AS rn
    FROM matter m WHERE NOT (matter_code IS NULL OR matter_code = '')) WHERE rn = 1
),
resolved AS (
  SELECT f.*, c.client_id, m.matter_id, m.status AS matter_status, m.lock_level, m.expense_schedule, m.trust_accounts
  FROM voucher_feed f
  LEFT JOIN clients c ON c.ckey = (CASE WHEN (f.exp_client IS NULL OR f.exp_client = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_client), 12)) END)
  LEFT JOIN matters m ON m.client_id = c.client_id AND m.mkey = (CASE WHEN (f.exp_matter IS NULL OR f.exp_matter = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_matter), 12)) END)
),
trust AS (SELECT *, (CASE WHEN coalesce(regexp_full_match(invoice_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) IS NOT NULL, false) THEN TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) END) AS invoice_amount FROM resolved WHERE record_type = 'T' AND matter_id IS NOT NULL),
accounts AS (
  SELECT t.source_file, t.line_no, a.acct.bank AS bank, a.acct.balance AS balance, a.pos
  FROM trust t, (SELECT unnest(t.trust_accounts) AS acct, generate_subscripts(t.trust_accounts, 1) AS pos) a
)
SELECT t.source_file, t.line_no, t.matter_id,
  (SELECT min(a.bank) FROM accounts a WHERE a.source_file = t.source_file AND a.line_no = t.line_no
     AND a.balance >= t.invoice_amount) AS chosen_bank
FROM trust t WHERE (t.trust_bank IS NULL OR t.trust_bank = '') AND t.invoice_amount IS NOT NULL) p
                    WHERE p.source_file = t.source_file AND p.line_no = t.line_no AND p.chosen_bank IS NOT NULL)
  UNION ALL
  SELECT h.source_file, h.line_no, d.rule
  FROM voucher_feed h
  JOIN (
    SELECT r.source_file, r.vendor_code, r.invoice_nbr, 'V28' AS rule FROM voucher_feed r
      JOIN (WITH clients AS (
  SELECT client_id, ckey FROM (
    SELECT client_id, upper(right('000000000000' || rtrim(client_code), 12)) AS ckey,
           row_number() OVER (PARTITION BY upper(right('000000000000' || rtrim(client_code), 12)) ORDER BY client_id) AS rn
    FROM client WHERE NOT (client_code IS NULL OR client_code = '')) WHERE rn = 1
),
matters AS (
  SELECT * FROM (
    SELECT m.*, upper(right('000000000000' || rtrim(matter_code), 12)) AS mkey,
           row_number() OVER (PARTITION BY client_id, upper(right('000000000000' || rtrim(matter_code), 12)) ORDER BY matter_id) AS rn
    FROM matter m WHERE NOT (matter_code IS NULL OR matter_code = '')) WHERE rn = 1
),
resolved AS (
  SELECT f.*, c.client_id, m.matter_id, m.status AS matter_status, m.lock_level, m.expense_schedule, m.trust_accounts
  FROM voucher_feed f
  LEFT JOIN clients c ON c.ckey = (CASE WHEN (f.exp_client IS NULL OR f.exp_client = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_client), 12)) END)
  LEFT JOIN matters m ON m.client_id = c.client_id AND m.mkey = (CASE WHEN (f.exp_matter IS NULL OR f.exp_matter = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_matter), 12)) END)
)
SELECT source_file, line_no, record_type, client_id, matter_id, client_id IS NOT NULL AS client_known, matter_id IS NOT NULL AS matter_known
FROM resolved WHERE record_type IN ('T', 'E')) c ON c.source_file = r.source_file AND c.line_no = r.line_no
      WHERE r.record_type = 'E' AND NOT (c.client_known AND c.matter_known)
    UNION ALL
    SELECT r.source_file, r.vendor_code, r.invoice_nbr, 'V29' FROM voucher_feed r
      JOIN (WITH clients AS (
  SELECT client_id, ckey FROM (
    SELECT client_id, upper(right('000000000000' || rtrim(client_code), 12)) AS ckey,
           row_number() OVER (PARTITION BY upper(right('000000000000' || rtrim(client_code), 12)) ORDER BY client_id) AS rn
    FROM client WHERE NOT (client_code IS NULL OR client_code = '')) WHERE rn = 1
),
matters AS (
  SELECT * FROM (
    SELECT m.*, upper(right('000000000000' || rtrim(matter_code), 12)) AS mkey,
           row_number() OVER (PARTITION BY client_id, upper(right('000000000000' || rtrim(matter_code), 12)) ORDER BY matter_id) AS rn
    FROM matter m WHERE NOT (matter_code IS NULL OR matter_code = '')) WHERE rn = 1
),
resolved AS (
  SELECT f.*, c.client_id, m.matter_id, m.status AS matter_status, m.lock_level, m.expense_schedule, m.trust_accounts
  FROM voucher_feed f
  LEFT JOIN clients c ON c.ckey = (CASE WHEN (f.exp_client IS NULL OR f.exp_client = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_client), 12)) END)
  LEFT JOIN matters m ON m.client_id = c.client_id AND m.mkey = (CASE WHEN (f.exp_matter IS NULL OR f.exp_matter = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_matter), 12)) END)
),
ap_lines AS (
  SELECT r.* FROM resolved r
  WHERE r.record_type = 'E' AND EXISTS (
    SELECT 1 FROM voucher_feed h WHERE h.record_type = 'A' AND h.source_file = r.source_file
      AND h.vendor_code = r.vendor_code AND h.invoice_nbr = r.invoice_nbr)
)
SELECT source_file, line_no, matter_id,
  coalesce(matter_status = 'O', false) AS is_open, coalesce(lock_level <= 1, false) AS allows_expenses
FROM ap_lines) e ON e.source_file = r.source_file AND e.line_no = r.line_no
      WHERE NOT (e.is_open AND e.allows_expenses)
    UNION ALL
    SELECT r.source_file, r.vendor_code, r.invoice_nbr, 'V30' FROM voucher_feed r
      JOIN (SELECT d.source_file, d.line_no, d.exp_code
FROM voucher_feed d
WHERE d.record_type = 'E'
  AND EXISTS (SELECT 1 FROM voucher_feed h WHERE h.record_type = 'A' AND h.source_file = d.source_file
                AND h.vendor_code = d.vendor_code AND h.invoice_nbr = d.invoice_nbr)
  AND coalesce(upper(rtrim(d.exp_code)) NOT IN ('E0', 'E1', 'E2', 'E3', 'E4'), true)) u ON u.source_file = r.source_file AND u.line_no = r.line_no
    UNION ALL
    SELECT r.source_file, r.vendor_code, r.invoice_nbr, 'V31' FROM voucher_feed r
      JOIN (SELECT d.source_file, d.line_no, d.exp_task_code
FROM voucher_feed d
WHERE d.record_type = 'E'
  AND EXISTS (SELECT 1 FROM voucher_feed h WHERE h.record_type = 'A' AND h.source_file = d.source_file
                AND h.vendor_code = d.vendor_code AND h.invoice_nbr = d.invoice_nbr)
  AND NOT (d.exp_task_code IS NULL OR d.exp_task_code = '') AND upper(rtrim(d.exp_task_code)) NOT IN ('T0', 'T1')) u ON u.source_file = r.source_file AND u.line_no = r.line_no
    UNION ALL
    SELECT r.source_file, r.vendor_code, r.invoice_nbr, 'RATE' FROM voucher_feed r
      JOIN (WITH clients AS (
  SELECT client_id, ckey FROM (
    SELECT client_id, upper(right('000000000000' || rtrim(client_code), 12)) AS ckey,
           row_number() OVER (PARTITION BY upper(right('000000000000' || rtrim(client_code), 12)) ORDER BY client_id) AS rn
    FROM client WHERE NOT (client_code IS NULL OR client_code = '')) WHERE rn = 1
),
matters AS (
  SELECT * FROM (
    SELECT m.*, upper(right('000000000000' || rtrim(matter_code), 12)) AS mkey,
           row_number() OVER (PARTITION BY client_id, upper(right('000000000000' || rtrim(matter_code), 12)) ORDER BY matter_id) AS rn
    FROM matter m WHERE NOT (matter_code IS NULL OR matter_code = '')) WHERE rn = 1
),
resolved AS (
  SELECT f.*, c.client_id, m.matter_id, m.status AS matter_status, m.lock_level, m.expense_schedule, m.trust_accounts
  FROM voucher_feed f
  LEFT JOIN clients c ON c.ckey = (CASE WHEN (f.exp_client IS NULL OR f.exp_client = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_client), 12)) END)
  LEFT JOIN matters m ON m.client_id = c.client_id AND m.mkey = (CASE WHEN (f.exp_matter IS NULL OR f.exp_matter = '') THEN NULL ELSE upper(right('000000000000' || rtrim(f.exp_matter), 12)) END)
),
ap_lines AS (
  SELECT r.* FROM resolved r
  WHERE r.record_type = 'E' AND EXISTS (
    SELECT 1 FROM voucher_feed h WHERE h.record_type = 'A' AND h.source_file = r.source_file
      AND h.vendor_code = r.vendor_code AND h.invoice_nbr = r.invoice_nbr)
),
rates AS (
  SELECT * FROM (VALUES ('STDR', 'E0', 0.25, 'N'), ('STDR', 'E1', 0.50, 'N'), ('STDR', 'E2', 0.75, 'N'), ('STDR', 'E3', 1.00, 'N'),
                        ('PREM', 'E0', 0.50, 'Y'), ('PREM', 'E1', 1.00, 'Y')) t(schedule, code, multiplier, summ)
),
lines AS (
  SELECT l.source_file, l.line_no, l.matter_id, l.expense_schedule AS schedule, (CASE WHEN coalesce(regexp_full_match(l.exp_units, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(l.exp_units) AS DECIMAL(19,4)) IS NOT NULL, false) THEN TRY_CAST(trim(l.exp_units) AS DECIMAL(19,4)) END) AS units,
    l.exp_amount, coalesce(r_own.multiplier, r_std.multiplier) AS multiplier, CASE WHEN r_own.multiplier IS NOT NULL THEN r_own.summ ELSE r_std.summ END AS summ
  FROM ap_lines l
  LEFT JOIN rates r_own ON r_own.schedule = l.expense_schedule AND r_own.code = upper(rtrim(l.exp_code))
  LEFT JOIN rates r_std ON r_std.schedule = 'STDR' AND r_std.code = upper(rtrim(l.exp_code))
  WHERE l.matter_id IS NOT NULL AND upper(rtrim(l.exp_code)) IN ('E0', 'E1', 'E2', 'E3', 'E4')
)
SELECT source_file, line_no, matter_id, schedule, units, CAST(multiplier AS DECIMAL(19,4)) AS multiplier, summ AS "summarize",
  CASE WHEN (exp_amount IS NULL OR exp_amount = '') THEN CAST(round(units * multiplier, 4) AS DECIMAL(19,4)) ELSE (CASE WHEN coalesce(regexp_full_match(exp_amount, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(exp_amount) AS DECIMAL(19,4)) IS NOT NULL, false) THEN TRY_CAST(trim(exp_amount) AS DECIMAL(19,4)) END) END AS amount,
  CASE WHEN NOT (exp_amount IS NULL OR exp_amount = '') THEN 'U' WHEN schedule = 'STDR' THEN '2' ELSE '1' END AS amount_source
FROM lines) p ON p.source_file = r.source_file AND p.line_no = r.line_no
      WHERE p.multiplier IS NULL
    UNION ALL
    SELECT r.source_file, r.vendor_code, r.invoice_nbr, 'V32' FROM voucher_feed r
      JOIN (WITH chart AS (SELECT i AS account_id, CAST(5000 + i AS VARCHAR) || '-000' AS account_nbr FROM range(25) t(i))
SELECT g.source_file, g.line_no, c.account_id, c.account_id IS NOT NULL AS known
FROM voucher_feed g LEFT JOIN chart c ON c.account_nbr = rtrim(g.gl_dist_acct)
WHERE g.record_type = 'G') g ON g.source_file = r.source_file AND g.line_no = r.line_no
      WHERE NOT g.known
  ) d ON d.source_file = h.source_file AND d.vendor_code = h.vendor_code AND d.invoice_nbr = h.invoice_nbr
  WHERE h.record_type = 'A'
  UNION ALL SELECT source_file, line_no, 'V33' FROM (WITH vendors AS (
  SELECT * FROM (
    SELECT v.*, upper(right('000000000000' || rtrim(vendor_code), 12)) AS vkey,
           row_number() OVER (PARTITION BY upper(right('000000000000' || rtrim(vendor_code), 12)) ORDER BY vendor_id) AS rn
    FROM ap_vendor v WHERE NOT (vendor_code IS NULL OR vendor_code = '')) WHERE rn = 1
)
SELECT h.source_file, h.line_no, v.vendor_id
FROM voucher_feed h JOIN vendors v ON v.vkey = (CASE WHEN (h.vendor_code IS NULL OR h.vendor_code = '') THEN NULL ELSE upper(right('000000000000' || rtrim(h.vendor_code), 12)) END)
WHERE h.record_type = 'A' AND v.default_gl_account IS NULL
  AND NOT EXISTS (SELECT 1 FROM voucher_feed g WHERE g.record_type = 'G' AND g.source_file = h.source_file
                    AND g.vendor_code = h.vendor_code AND g.invoice_nbr = h.invoice_nbr))
),
verdicts AS (
  SELECT h.source_file, h.line_no, h.record_type,
    coalesce((SELECT list(DISTINCT r.rule ORDER BY CASE WHEN r.rule = 'RATE' THEN 1000 ELSE CAST(substring(r.rule, 2) AS INTEGER) END)
              FROM reasons r WHERE r.source_file = h.source_file AND r.line_no = h.line_no), []) AS reasons
  FROM voucher_feed h
  WHERE h.record_type IN ('A', 'T') AND h.source_file IN (SELECT source_file FROM valid_files)
),
accepted AS (SELECT source_file, line_no, record_type FROM verdicts WHERE len(reasons) = 0),
numbered AS (
  SELECT source_file, line_no, record_type,
    100 + dense_rank() OVER (ORDER BY source_file) AS batch_nbr,
    row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS record_nbr,
    (SELECT max(voucher_nbr) FROM posted_voucher) + row_number() OVER (ORDER BY source_file, line_no) AS voucher_nbr
  FROM accepted
),
vendors AS (
  SELECT * FROM (
    SELECT v.*, upper(right('000000000000' || rtrim(vendor_code), 12)) AS vkey,
           row_number() OVER (PARTITION BY upper(right('000000000000' || rtrim(vendor_code), 12)) ORDER BY vendor_id) AS rn
    FROM ap_vendor v WHERE NOT (vendor_code IS NULL OR vendor_code = '')) WHERE rn = 1
)
SELECT n.batch_nbr, n.record_nbr, 'A' AS type, 'N' AS posted, n.voucher_nbr, (CASE WHEN regexp_full_match(h.voucher_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(h.voucher_date, '/')[3] AS INTEGER), CAST(string_split(h.voucher_date, '/')[1] AS INTEGER), CAST(string_split(h.voucher_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(h.voucher_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(h.voucher_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(h.voucher_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(h.voucher_date, '/')[3] AS INTEGER) END, CAST(string_split(h.voucher_date, '/')[1] AS INTEGER), CAST(string_split(h.voucher_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(h.voucher_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(h.voucher_date, '-')[1] AS INTEGER), CAST(string_split(h.voucher_date, '-')[2] AS INTEGER), CAST(string_split(h.voucher_date, '-')[3] AS INTEGER))) END) AS voucher_date,
  v.vendor_id, CAST(NULL AS BIGINT) AS matter_id, CAST(NULL AS VARCHAR) AS bank, coalesce(h.po_nbr, '') AS po_nbr, coalesce(h.invoice_nbr, '') AS invoice_nbr,
  pd.invoice_date, pd.due_date, pd.discount_date, (CASE WHEN coalesce(regexp_full_match(h.invoice_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(h.invoice_amt) AS DECIMAL(19,4)) IS NOT NULL, false) THEN TRY_CAST(trim(h.invoice_amt) AS DECIMAL(19,4)) END) AS invoice_amount, CASE WHEN (h.non_disc_amt IS NULL OR h.non_disc_amt = '') THEN CAST(0 AS DECIMAL(19,4)) ELSE (CASE WHEN coalesce(regexp_full_match(h.non_disc_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(h.non_disc_amt) AS DECIMAL(19,4)) IS NOT NULL, false) THEN TRY_CAST(trim(h.non_disc_amt) AS DECIMAL(19,4)) END) END AS non_discount_amount,
  CAST(0 AS DECIMAL(19,4)) AS discount_amount, v.gets_1099 AS on_1099, CASE WHEN (h.separate_check IS NULL OR h.separate_check = '') THEN v.separate_check ELSE h.separate_check END AS separate_check, coalesce(v.discount_account, 1) AS discount_account,
  CASE WHEN (h.ap_acct IS NULL OR h.ap_acct = '') THEN (CASE WHEN (v.default_ap_account IS NULL OR v.default_ap_account = '') THEN 'AP1' ELSE v.default_ap_account END) ELSE h.ap_acct END AS ap_account, replace(h.vch_reference, '''', '') AS memo
FROM numbered n
JOIN voucher_feed h ON h.source_file = n.source_file AND h.line_no = n.line_no
JOIN vendors v ON v.vkey = (CASE WHEN (h.vendor_code IS NULL OR h.vendor_code = '') THEN NULL ELSE upper(right('000000000000' || rtrim(h.vendor_code), 12)) END)
JOIN (WITH vendors AS (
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
FROM h WHERE invoice_date IS NOT NULL) pd ON pd.source_file = n.source_file AND pd.line_no = n.line_no
WHERE n.record_type = 'A'
