-- Unbilled time: rows linked to an in-scope entry become N.
WITH in_scope AS (
  SELECT e.entry_id FROM time_entry e JOIN matter m ON m.matter_id = e.matter_id
  WHERE upper(rtrim(m.agreement)) IN ('N', 'B') AND upper(rtrim(e.source)) = 'MOBILE'
)
SELECT u.detail_id, u.matter_id, u.period_year, u.period_nbr, u.timekeeper_id, u.task_code, u.activity_code,
  CASE WHEN EXISTS (SELECT 1 FROM time_link l WHERE l.detail_id = u.detail_id AND l.entry_id IN (SELECT entry_id FROM in_scope))
       THEN 'N' ELSE u.billable_flag END AS billable_flag,
  u.hours_to_bill, u.actual_hours, u.amount
FROM unbilled_time u
