-- Listing rows that change when in-scope entries are flagged N: old rows removed, new rows added.
WITH e AS (SELECT DISTINCT * FROM time_entry),
l AS (SELECT DISTINCT entry_id, detail_id FROM time_link),
listed AS (
  SELECT
    CASE WHEN regexp_full_match(c.client_code, '[0-9]+')
         THEN lpad(ltrim(c.client_code, '0'), CAST(least(length(c.client_code), greatest(4, length(ltrim(c.client_code, '0')))) AS INTEGER), '0')
         ELSE c.client_code END AS client_code,
    CASE WHEN regexp_full_match(m.matter_code, '[0-9]+')
         THEN lpad(ltrim(m.matter_code, '0'), CAST(least(length(m.matter_code), greatest(6, length(ltrim(m.matter_code, '0')))) AS INTEGER), '0')
         ELSE m.matter_code END AS matter_code,
    m.agreement,
    strftime(e.entry_date, '%m/%d/%Y') AS entry_date,
    e.timekeeper_id, e.billable_flag AS old_flag, e.actual_hours, e.hours_to_bill, e.amount,
    coalesce(CAST(b.bill_nbr AS VARCHAR), '') AS bill_nbr,
    replace(substring(e.narrative, 1, 1500), chr(10), ' ') AS narrative,
    CASE WHEN e.status < 7 THEN 'Draft' WHEN e.status = 7 THEN 'Posted' WHEN e.status = 8 THEN 'On Prebill' ELSE 'Billed' END AS status_label,
    e.source
  FROM e
  JOIN matter m ON m.matter_id = e.matter_id
  JOIN client c ON c.client_id = m.client_id
  LEFT JOIN l ON l.entry_id = e.entry_id
  LEFT JOIN billed_time b ON b.detail_id = l.detail_id
  WHERE upper(rtrim(m.agreement)) IN ('N', 'B') AND upper(rtrim(e.source)) = 'MOBILE'
)
SELECT 'removed' AS change, client_code, matter_code, agreement, entry_date, timekeeper_id, old_flag AS billable_flag,
       actual_hours, hours_to_bill, amount, bill_nbr, narrative, status_label, source
FROM listed WHERE old_flag IS DISTINCT FROM 'N'
UNION ALL
SELECT 'added', client_code, matter_code, agreement, entry_date, timekeeper_id, 'N',
       actual_hours, hours_to_bill, amount, bill_nbr, narrative, status_label, source
FROM listed WHERE old_flag IS DISTINCT FROM 'N'
