-- Expense lines priced by the matter's schedule rate, else the standard rate.
WITH clients AS (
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
FROM lines
