-- Rows written and rows changed per table rewritten by the repair (summaries from the repaired unbilled time).
WITH nb AS (SELECT matter_id FROM matter WHERE upper(rtrim(agreement)) IN ('N', 'B')),
e AS (SELECT DISTINCT * FROM time_entry),
in_scope AS (SELECT entry_id FROM e WHERE upper(rtrim(source)) = 'MOBILE' AND matter_id IN (SELECT matter_id FROM nb)),
hit AS (SELECT DISTINCT detail_id FROM time_link WHERE entry_id IN (SELECT entry_id FROM in_scope)),
hit_batch AS (SELECT detail_id FROM hit WHERE detail_id IN (SELECT detail_id FROM batch_detail WHERE record_type IN (1, 2))),
new_unbilled AS (
  SELECT matter_id, period_year, period_nbr, timekeeper_id, task_code, activity_code,
    CASE WHEN detail_id IN (SELECT detail_id FROM hit) THEN 'N' ELSE billable_flag END AS billable_flag,
    hours_to_bill, actual_hours, amount
  FROM unbilled_time
),
ledger AS (
  SELECT * FROM new_unbilled
  UNION ALL
  SELECT matter_id, period_year, period_nbr, timekeeper_id, task_code, activity_code, billable_flag,
         hours_to_bill, actual_hours, amount FROM billed_time
),
scoped AS (SELECT * FROM ledger WHERE matter_id IN (SELECT matter_id FROM nb)),
ptotals AS (
  SELECT matter_id, period_year, period_nbr, timekeeper_id, task_code, activity_code,
    CAST(sum(CASE WHEN upper(rtrim(billable_flag)) = 'Y' THEN hours_to_bill ELSE 0 END) AS DECIMAL(12,2)) AS b,
    CAST(sum(CASE WHEN upper(rtrim(billable_flag)) = 'N' THEN actual_hours ELSE 0 END) AS DECIMAL(12,2)) AS n,
    CAST(sum(amount) AS DECIMAL(19,4)) AS f
  FROM scoped WHERE period_year >= 2019
  GROUP BY matter_id, period_year, period_nbr, timekeeper_id, task_code, activity_code
),
itotals AS (
  SELECT matter_id, timekeeper_id,
    CAST(sum(CASE WHEN upper(rtrim(billable_flag)) = 'Y' THEN hours_to_bill ELSE 0 END) AS DECIMAL(12,2)) AS b,
    CAST(sum(CASE WHEN upper(rtrim(billable_flag)) = 'N' THEN actual_hours ELSE 0 END) AS DECIMAL(12,2)) AS n,
    CAST(sum(amount) AS DECIMAL(19,4)) AS f
  FROM scoped GROUP BY matter_id, timekeeper_id
)
SELECT 'time_entry' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE entry_id IN (SELECT entry_id FROM in_scope) AND billable_flag IS DISTINCT FROM 'N') AS changed
FROM e
UNION ALL
SELECT 'batch_detail', count(*),
  count(*) FILTER (WHERE detail_id IN (SELECT detail_id FROM hit_batch) AND billable_flag IS DISTINCT FROM 'N')
FROM batch_detail
UNION ALL
SELECT 'unbilled_time', count(*),
  count(*) FILTER (WHERE detail_id IN (SELECT detail_id FROM hit) AND billable_flag IS DISTINCT FROM 'N')
FROM unbilled_time
UNION ALL
SELECT 'fee_period_summary', count(*),
  count(*) FILTER (WHERE t.matter_id IS NOT NULL AND (s.billable_hours IS DISTINCT FROM t.b
                   OR s.nonbillable_hours IS DISTINCT FROM t.n OR s.fee_value IS DISTINCT FROM t.f))
FROM fee_period_summary s
LEFT JOIN ptotals t
  ON s.matter_id = t.matter_id AND s.period_year = t.period_year AND s.period_nbr = t.period_nbr
 AND s.timekeeper_id = t.timekeeper_id
 AND s.task_code IS NOT DISTINCT FROM t.task_code AND s.activity_code IS NOT DISTINCT FROM t.activity_code
UNION ALL
SELECT 'fee_itd_summary', count(*),
  count(*) FILTER (WHERE t.matter_id IS NOT NULL AND (s.billable_hours IS DISTINCT FROM t.b
                   OR s.nonbillable_hours IS DISTINCT FROM t.n OR s.fee_value IS DISTINCT FROM t.f))
FROM fee_itd_summary s
LEFT JOIN itotals t ON s.matter_id = t.matter_id AND s.timekeeper_id = t.timekeeper_id
