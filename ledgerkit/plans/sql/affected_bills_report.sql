-- Bills holding in-scope time: joined (billed, link, entry) rows counted per displayed bill key.
WITH in_scope AS (
  SELECT DISTINCT e.entry_id FROM time_entry e JOIN matter m ON m.matter_id = e.matter_id
  WHERE upper(rtrim(m.agreement)) IN ('N', 'B') AND upper(rtrim(e.source)) = 'MOBILE'
),
links AS (SELECT DISTINCT entry_id, detail_id FROM time_link),
joined AS (
  SELECT b.matter_id, b.bill_nbr, b.bill_date
  FROM billed_time b
  JOIN links l ON l.detail_id = b.detail_id
  JOIN in_scope i ON i.entry_id = l.entry_id
),
coded AS (
  SELECT c.client_code, m.matter_code, j.bill_nbr, j.bill_date
  FROM joined j JOIN matter m ON m.matter_id = j.matter_id JOIN client c ON c.client_id = m.client_id
)
SELECT
  CASE WHEN regexp_full_match(client_code, '[0-9]+')
       THEN lpad(ltrim(client_code, '0'), CAST(least(length(client_code), greatest(4, length(ltrim(client_code, '0')))) AS INTEGER), '0')
       ELSE client_code END AS client_code,
  CASE WHEN regexp_full_match(matter_code, '[0-9]+')
       THEN lpad(ltrim(matter_code, '0'), CAST(least(length(matter_code), greatest(6, length(ltrim(matter_code, '0')))) AS INTEGER), '0')
       ELSE matter_code END AS matter_code,
  bill_nbr,
  strftime(bill_date, '%m/%d/%Y') AS bill_date,
  count(*) AS total_entries
FROM coded
GROUP BY 1, 2, 3, 4
