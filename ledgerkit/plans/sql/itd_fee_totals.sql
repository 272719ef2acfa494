-- Inception-to-date fee measures per (matter, timekeeper) over both ledgers of N/B matters.
WITH ledger AS (
  SELECT matter_id, timekeeper_id, billable_flag, hours_to_bill, actual_hours, amount FROM unbilled_time
  UNION ALL
  SELECT matter_id, timekeeper_id, billable_flag, hours_to_bill, actual_hours, amount FROM billed_time
)
SELECT matter_id, timekeeper_id,
  CAST(sum(CASE WHEN upper(rtrim(billable_flag)) = 'Y' THEN hours_to_bill ELSE 0 END) AS DECIMAL(12,2)) AS billable_hours,
  CAST(sum(CASE WHEN upper(rtrim(billable_flag)) = 'N' THEN actual_hours ELSE 0 END) AS DECIMAL(12,2)) AS nonbillable_hours,
  CAST(sum(amount) AS DECIMAL(19,4)) AS fee_value
FROM ledger
WHERE matter_id IN (SELECT matter_id FROM matter WHERE upper(rtrim(agreement)) IN ('N', 'B'))
GROUP BY matter_id, timekeeper_id
