-- March maintenance of the machine with the most alarm readings in March.
WITH top AS (
  SELECT machine_id FROM machine_readings
  WHERE date BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00' AND alarms IS NOT NULL
  GROUP BY machine_id ORDER BY count(*) DESC, machine_id LIMIT 1)
SELECT machine_id, date, maintenance_type, notes FROM maintenance_log
WHERE machine_id IN (SELECT machine_id FROM top)
  AND date BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'
