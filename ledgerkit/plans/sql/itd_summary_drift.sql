-- Stored inception-to-date rows of N/B matters against recomputed totals.
WITH ledger AS (
  SELECT matter_id, timekeeper_id, billable_flag, hours_to_bill, actual_hours, amount FROM unbilled_time
  UNION ALL
  SELECT matter_id, timekeeper_id, billable_flag, hours_to_bill, actual_hours, amount FROM billed_time
),
totals AS (
  SELECT matter_id, timekeeper_id,
    CAST(sum(CASE WHEN upper(rtrim(billable_flag)) = 'Y' THEN hours_to_bill ELSE 0 END) AS DECIMAL(12,2)) AS billable_hours,
    CAST(sum(CASE WHEN upper(rtrim(billable_flag)) = 'N' THEN actual_hours ELSE 0 END) AS DECIMAL(12,2)) AS nonbillable_hours,
    CAST(sum(amount) AS DECIMAL(19,4)) AS fee_value
  FROM ledger
  WHERE matter_id IN (SELECT matter_id FROM matter WHERE upper(rtrim(agreement)) IN ('N', 'B'))
  GROUP BY matter_id, timekeeper_id
),
stored AS (
  SELECT * FROM fee_itd_summary
  WHERE matter_id IN (SELECT matter_id FROM matter WHERE upper(rtrim(agreement)) IN ('N', 'B'))
)
SELECT coalesce(s.matter_id, t.matter_id) AS matter_id, coalesce(s.timekeeper_id, t.timekeeper_id) AS timekeeper_id,
  CASE WHEN s.matter_id IS NULL THEN 'missing_row' WHEN t.matter_id IS NULL THEN 'no_time' ELSE 'differs' END AS status,
  s.billable_hours AS stored_billable_hours, s.nonbillable_hours AS stored_nonbillable_hours, s.fee_value AS stored_fee_value,
  t.billable_hours AS total_billable_hours, t.nonbillable_hours AS total_nonbillable_hours, t.fee_value AS total_fee_value
FROM stored s
FULL OUTER JOIN totals t ON s.matter_id = t.matter_id AND s.timekeeper_id = t.timekeeper_id
WHERE s.matter_id IS NULL OR t.matter_id IS NULL
   OR s.billable_hours IS DISTINCT FROM t.billable_hours
   OR s.nonbillable_hours IS DISTINCT FROM t.nonbillable_hours
   OR s.fee_value IS DISTINCT FROM t.fee_value
