-- Stored period summaries refreshed where all six keys match a total, nulls equal.
WITH ledger AS (
  SELECT matter_id, period_year, period_nbr, timekeeper_id, task_code, activity_code,
         billable_flag, hours_to_bill, actual_hours, amount FROM unbilled_time
  UNION ALL
  SELECT matter_id, period_year, period_nbr, timekeeper_id, task_code, activity_code,
         billable_flag, hours_to_bill, actual_hours, amount FROM billed_time
),
totals AS (
  SELECT matter_id, period_year, period_nbr, timekeeper_id, task_code, activity_code,
    CAST(sum(CASE WHEN upper(rtrim(billable_flag)) = 'Y' THEN hours_to_bill ELSE 0 END) AS DECIMAL(12,2)) AS billable_hours,
    CAST(sum(CASE WHEN upper(rtrim(billable_flag)) = 'N' THEN actual_hours ELSE 0 END) AS DECIMAL(12,2)) AS nonbillable_hours,
    CAST(sum(amount) AS DECIMAL(19,4)) AS fee_value
  FROM ledger
  WHERE period_year >= 2019
    AND matter_id IN (SELECT matter_id FROM matter WHERE upper(rtrim(agreement)) IN ('N', 'B'))
  GROUP BY matter_id, period_year, period_nbr, timekeeper_id, task_code, activity_code
)
SELECT s.matter_id, s.period_year, s.period_nbr, s.timekeeper_id, s.task_code, s.activity_code,
  CASE WHEN t.matter_id IS NULL THEN s.billable_hours ELSE t.billable_hours END AS billable_hours,
  CASE WHEN t.matter_id IS NULL THEN s.nonbillable_hours ELSE t.nonbillable_hours END AS nonbillable_hours,
  CASE WHEN t.matter_id IS NULL THEN s.fee_value ELSE t.fee_value END AS fee_value
FROM fee_period_summary s
LEFT JOIN totals t
  ON s.matter_id = t.matter_id AND s.period_year = t.period_year AND s.period_nbr = t.period_nbr
 AND s.timekeeper_id = t.timekeeper_id
 AND s.task_code IS NOT DISTINCT FROM t.task_code AND s.activity_code IS NOT DISTINCT FROM t.activity_code
