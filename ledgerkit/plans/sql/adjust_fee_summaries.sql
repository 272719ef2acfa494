-- Stored fee summaries after the unbilled time that a repair flags N has moved from billable to non-billable hours.
WITH nb AS (SELECT matter_id FROM matter WHERE upper(rtrim(agreement, ' ')) IN ('N', 'B')),
hit AS (
  SELECT DISTINCT detail_id FROM time_link WHERE entry_id IN (
    SELECT entry_id FROM time_entry WHERE upper(rtrim(source, ' ')) = 'MOBILE' AND matter_id IN (SELECT matter_id FROM nb))
),
changed AS (
  SELECT *, CASE WHEN upper(rtrim(billable_flag, ' ')) = 'Y' THEN coalesce(hours_to_bill, 0) ELSE 0 END AS fewer,
    coalesce(actual_hours, 0) AS more
  FROM unbilled_time
  WHERE detail_id IN (SELECT detail_id FROM hit) AND matter_id IN (SELECT matter_id FROM nb)
    AND upper(rtrim(billable_flag, ' ')) IS DISTINCT FROM 'N'
)
SELECT 'period' AS summary, s.matter_id, s.period_year, s.period_nbr, s.timekeeper_id, s.task_code, s.activity_code,
  CAST(coalesce(any_value(s.billable_hours), 0) - sum(c.fewer) AS DECIMAL(12,2)) AS billable_hours,
  CAST(coalesce(any_value(s.nonbillable_hours), 0) + sum(c.more) AS DECIMAL(12,2)) AS nonbillable_hours,
  any_value(s.fee_value) AS fee_value
FROM fee_period_summary s JOIN changed c
  ON s.matter_id = c.matter_id AND s.period_year = c.period_year AND s.period_nbr = c.period_nbr
 AND s.timekeeper_id = c.timekeeper_id
 AND s.task_code IS NOT DISTINCT FROM c.task_code AND s.activity_code IS NOT DISTINCT FROM c.activity_code
WHERE s.period_year >= 2019
GROUP BY ALL
UNION ALL
SELECT 'itd', s.matter_id, NULL, NULL, s.timekeeper_id, NULL, NULL,
  CAST(coalesce(any_value(s.billable_hours), 0) - sum(c.fewer) AS DECIMAL(12,2)),
  CAST(coalesce(any_value(s.nonbillable_hours), 0) + sum(c.more) AS DECIMAL(12,2)),
  any_value(s.fee_value)
FROM fee_itd_summary s JOIN changed c ON s.matter_id = c.matter_id AND s.timekeeper_id = c.timekeeper_id
GROUP BY ALL
