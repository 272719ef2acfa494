-- Distinct time entries, in-scope ones flagged N.
SELECT DISTINCT
  e.entry_id, e.matter_id, e.timekeeper_id, e.entry_date, e.entered_at, e.source, e.status,
  CASE
    WHEN upper(rtrim(e.source)) = 'MOBILE'
     AND e.matter_id IN (SELECT matter_id FROM matter WHERE upper(rtrim(agreement)) IN ('N', 'B'))
    THEN 'N' ELSE e.billable_flag
  END AS billable_flag,
  e.actual_hours, e.hours_to_bill, e.amount, e.narrative
FROM time_entry e
