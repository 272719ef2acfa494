-- Both ledgers once all bills that hold in-scope time are taken back.
WITH bills AS (
  SELECT DISTINCT b.bill_nbr
  FROM billed_time b JOIN time_link l USING (detail_id) JOIN time_entry e USING (entry_id)
  JOIN matter m ON m.matter_id = e.matter_id
  WHERE upper(rtrim(m.agreement)) IN ('N', 'B') AND upper(rtrim(e.source)) = 'MOBILE'
)
SELECT CASE WHEN bill_nbr IN (FROM bills) THEN 'U' ELSE 'B' END AS ledger, detail_id,
       CASE WHEN bill_nbr IN (FROM bills) THEN bill_nbr END AS unposted_from,
       matter_id, period_year, period_nbr, timekeeper_id, task_code, activity_code, billable_flag,
       hours_to_bill, actual_hours, amount,
       CASE WHEN bill_nbr NOT IN (FROM bills) THEN bill_nbr END AS bill_nbr,
       CASE WHEN bill_nbr NOT IN (FROM bills) THEN bill_date END AS bill_date
FROM billed_time
UNION ALL
SELECT 'U', detail_id, NULL, matter_id, period_year, period_nbr, timekeeper_id, task_code, activity_code,
       billable_flag, hours_to_bill, actual_hours, amount, NULL, NULL
FROM unbilled_time
