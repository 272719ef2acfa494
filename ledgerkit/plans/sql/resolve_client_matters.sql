-- Client, then matter within it, of trust headers and expense lines.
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
)
SELECT source_file, line_no, record_type, client_id, matter_id, client_id IS NOT NULL AS client_known, matter_id IS NOT NULL AS matter_known
FROM resolved WHERE record_type IN ('T', 'E')
