-- For trust vouchers naming no bank: lowest bank code covering the amount.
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
trust AS (SELECT *, (CASE WHEN coalesce(regexp_full_match(invoice_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) IS NOT NULL, false) THEN TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) END) AS invoice_amount FROM resolved WHERE record_type = 'T' AND matter_id IS NOT NULL),
accounts AS (
  SELECT t.source_file, t.line_no, a.acct.bank AS bank, a.acct.balance AS balance, a.pos
  FROM trust t, (SELECT unnest(t.trust_accounts) AS acct, generate_subscripts(t.trust_accounts, 1) AS pos) a
)
SELECT t.source_file, t.line_no, t.matter_id,
  (SELECT min(a.bank) FROM accounts a WHERE a.source_file = t.source_file AND a.line_no = t.line_no
     AND a.balance >= t.invoice_amount) AS chosen_bank
FROM trust t WHERE (t.trust_bank IS NULL OR t.trust_bank = '') AND t.invoice_amount IS NOT NULL
