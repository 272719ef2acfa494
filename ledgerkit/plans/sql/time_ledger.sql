-- Unbilled (U) and billed (B) time stacked.
SELECT 'U' AS ledger, detail_id, matter_id, period_year, period_nbr, timekeeper_id, task_code, activity_code,
       billable_flag, hours_to_bill, actual_hours, amount, CAST(NULL AS BIGINT) AS bill_nbr
FROM unbilled_time
UNION ALL
SELECT 'B', detail_id, matter_id, period_year, period_nbr, timekeeper_id, task_code, activity_code,
       billable_flag, hours_to_bill, actual_hours, amount, bill_nbr
FROM billed_time
