-- Last case-insensitive match of each default pattern in the narrative.
SELECT DISTINCT entry_id,
  regexp_extract_all(narrative, '(?i)(deposition|hearing|trial)')[-1] AS proceeding,
  regexp_extract_all(narrative, '(?i)(motion|brief|memo)')[-1] AS document
FROM time_entry
