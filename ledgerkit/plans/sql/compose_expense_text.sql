-- Narratives and bill notes of expense lines of A vouchers, filled per options N,N,N,Y,Y,Y,N,N,Y.
WITH vendors AS (
  SELECT * FROM (
    SELECT v.*, upper(right('000000000000' || rtrim(vendor_code), 12)) AS vkey,
           row_number() OVER (PARTITION BY upper(right('000000000000' || rtrim(vendor_code), 12)) ORDER BY vendor_id) AS rn
    FROM ap_vendor v WHERE NOT (vendor_code IS NULL OR vendor_code = '')) WHERE rn = 1
)
SELECT d.source_file, d.line_no,
  replace(CASE WHEN (d.exp_narrative IS NULL OR d.exp_narrative = '') THEN concat_ws('; ', d.vendor_code, v.vendor_name, 'Invoice # ' || d.invoice_nbr)
               ELSE d.exp_narrative END, '''', '') AS narrative,
  replace(CASE WHEN (d.exp_bill_note IS NULL OR d.exp_bill_note = '') THEN 'Invoice # ' || d.invoice_nbr ELSE d.exp_bill_note END, '''', '') AS bill_note
FROM voucher_feed d JOIN vendors v ON v.vkey = (CASE WHEN (d.vendor_code IS NULL OR d.vendor_code = '') THEN NULL ELSE upper(right('000000000000' || rtrim(d.vendor_code), 12)) END)
WHERE d.record_type = 'E'
  AND EXISTS (SELECT 1 FROM voucher_feed h WHERE h.record_type = 'A' AND h.source_file = d.source_file
                AND h.vendor_code = d.vendor_code AND h.invoice_nbr = d.invoice_nbr)
