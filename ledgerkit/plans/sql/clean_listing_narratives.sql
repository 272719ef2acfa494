-- Narratives cut to 1,500 characters with line feeds as spaces.
SELECT DISTINCT entry_id, replace(substring(narrative, 1, 1500), chr(10), ' ') AS narrative_listed
FROM time_entry
