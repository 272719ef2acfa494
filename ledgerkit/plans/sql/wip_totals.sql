-- Unbilled hours to bill and amount per (matter, timekeeper).
SELECT matter_id, timekeeper_id,
  CAST(sum(hours_to_bill) AS DECIMAL(12,2)) AS wip_hours,
  CAST(sum(amount) AS DECIMAL(19,4)) AS wip_amount
FROM unbilled_time
GROUP BY matter_id, timekeeper_id
