-- Per matter with in-scope entries: what the repair would reflag.
WITH e AS (
  SELECT DISTINCT t.entry_id, t.matter_id, t.billable_flag, t.hours_to_bill
  FROM time_entry t JOIN matter m ON m.matter_id = t.matter_id
  WHERE upper(rtrim(m.agreement)) IN ('N', 'B') AND upper(rtrim(t.source)) = 'MOBILE'
),
per_matter AS (
  SELECT matter_id,
    count(*) AS in_scope_entries,
    count(*) FILTER (WHERE upper(rtrim(billable_flag)) IS DISTINCT FROM 'N') AS entries_to_reflag,
    CAST(coalesce(sum(hours_to_bill) FILTER (WHERE upper(rtrim(billable_flag)) IS DISTINCT FROM 'N'), 0) AS DECIMAL(12,2)) AS hours_reflagged
  FROM e GROUP BY matter_id
),
unbilled AS (
  SELECT e.matter_id, count(DISTINCT u.detail_id) AS n
  FROM e
  JOIN (SELECT DISTINCT entry_id, detail_id FROM time_link) l ON l.entry_id = e.entry_id
  JOIN unbilled_time u ON u.detail_id = l.detail_id
  WHERE upper(rtrim(u.billable_flag)) IS DISTINCT FROM 'N'
  GROUP BY e.matter_id
)
SELECT p.matter_id, p.in_scope_entries, p.entries_to_reflag, p.hours_reflagged, coalesce(u.n, 0) AS unbilled_to_reflag
FROM per_matter p LEFT JOIN unbilled u ON u.matter_id = p.matter_id
