-- In-scope time entries: non-billable matter, entered through the mobile app.
SELECT DISTINCT e.entry_id, e.matter_id, e.status, e.billable_flag
FROM time_entry e
JOIN matter m ON m.matter_id = e.matter_id
WHERE upper(rtrim(m.agreement)) IN ('N', 'B')
  AND upper(rtrim(e.source)) = 'MOBILE'
