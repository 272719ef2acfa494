-- A/P and discount accounts vouchers use per vendor, with firm defaults AP1 and 1.
SELECT vendor_id,
  CASE WHEN (default_ap_account IS NULL OR default_ap_account = '') THEN 'AP1' ELSE default_ap_account END AS ap_account,
  coalesce(discount_account, 1) AS discount_account, gets_1099, separate_check, due_days
FROM ap_vendor
