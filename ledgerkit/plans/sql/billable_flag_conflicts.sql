-- Linked time whose flag differs between the entry and a row of its detail.
WITH l AS (SELECT DISTINCT entry_id, detail_id FROM time_link),
e AS (SELECT DISTINCT entry_id, billable_flag FROM time_entry),
d AS (
  SELECT 'batch_detail' AS table_name, detail_id, record_type, billable_flag FROM batch_detail
  UNION ALL SELECT 'unbilled_time', detail_id, NULL, billable_flag FROM unbilled_time
  UNION ALL SELECT 'billed_time', detail_id, NULL, billable_flag FROM billed_time
)
SELECT d.table_name, l.entry_id, l.detail_id, d.record_type, e.billable_flag AS entry_flag, d.billable_flag AS detail_flag
FROM l JOIN e ON e.entry_id = l.entry_id JOIN d ON d.detail_id = l.detail_id
WHERE upper(rtrim(e.billable_flag, ' ')) IS DISTINCT FROM upper(rtrim(d.billable_flag, ' '))
