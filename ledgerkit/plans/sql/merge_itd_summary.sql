-- Stored inception-to-date summaries refreshed where (matter, timekeeper) matches a total.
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
)
SELECT s.matter_id, s.timekeeper_id,
  CASE WHEN t.matter_id IS NULL THEN s.billable_hours ELSE t.billable_hours END AS billable_hours,
  CASE WHEN t.matter_id IS NULL THEN s.nonbillable_hours ELSE t.nonbillable_hours END AS nonbillable_hours,
  CASE WHEN t.matter_id IS NULL THEN s.fee_value ELSE t.fee_value END AS fee_value
FROM fee_itd_summary s
LEFT JOIN totals t ON s.matter_id = t.matter_id AND s.timekeeper_id = t.timekeeper_id
