-- Distinct raw vendor codes sharing one twelve-character key.
WITH codes AS (SELECT DISTINCT vendor_code FROM voucher_feed WHERE NOT (vendor_code IS NULL OR vendor_code = ''))
SELECT upper(right('000000000000' || rtrim(vendor_code), 12)) AS code_key, count(*) AS n_codes,
       list_sort(list(vendor_code)) AS raw_codes
FROM codes GROUP BY 1 HAVING count(*) >= 2
