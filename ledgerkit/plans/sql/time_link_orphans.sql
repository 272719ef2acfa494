-- Distinct links whose entry or detail exists nowhere.
WITH l AS (SELECT DISTINCT entry_id, detail_id FROM time_link),
details AS (
  SELECT detail_id FROM batch_detail UNION SELECT detail_id FROM unbilled_time UNION SELECT detail_id FROM billed_time
)
SELECT entry_id, detail_id,
  entry_id NOT IN (SELECT entry_id FROM time_entry) AS missing_entry,
  detail_id NOT IN (SELECT detail_id FROM details) AS missing_detail
FROM l
WHERE entry_id NOT IN (SELECT entry_id FROM time_entry) OR detail_id NOT IN (SELECT detail_id FROM details)
