-- Batch details: every row of an id linked to an in-scope entry and having a type 1 or 2 row becomes N.
WITH in_scope AS (
  SELECT e.entry_id FROM time_entry e JOIN matter m ON m.matter_id = e.matter_id
  WHERE upper(rtrim(m.agreement)) IN ('N', 'B') AND upper(rtrim(e.source)) = 'MOBILE'
),
hit AS (
  SELECT DISTINCT l.detail_id FROM time_link l
  WHERE l.entry_id IN (SELECT entry_id FROM in_scope)
    AND l.detail_id IN (SELECT detail_id FROM batch_detail WHERE record_type IN (1, 2))
)
SELECT b.detail_id, b.record_type,
  CASE WHEN b.detail_id IN (SELECT detail_id FROM hit) THEN 'N' ELSE b.billable_flag END AS billable_flag
FROM batch_detail b
