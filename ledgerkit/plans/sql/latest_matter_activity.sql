-- Latest entry date on or before 2022-08-31 per matter, else its opening date.
SELECT m.matter_id,
  coalesce(max(e.entry_date), m.opened_on) AS last_activity,
  max(e.entry_date) IS NULL AS from_fallback
FROM matter m
LEFT JOIN time_entry e ON e.matter_id = m.matter_id AND e.entry_date <= DATE '2022-08-31'
GROUP BY m.matter_id, m.opened_on
