-- Total warnings per machine and model, largest first.
WITH readings AS (
  SELECT machine_id, date, num_treatments, num_warnings,
         CASE WHEN isfinite(hours_of_operation) OR isinf(hours_of_operation) THEN hours_of_operation END AS hours_of_operation,
         CASE WHEN isfinite(sensor_data) OR isinf(sensor_data) THEN sensor_data END AS sensor_data, alarms
  FROM machine_readings),
detail AS (
  SELECT r.*, i.manufacturer, i.location, i.model
  FROM readings r LEFT JOIN machine_info i USING (machine_id)),
totals AS (
  SELECT machine_id, model, CAST(coalesce(sum(num_warnings), 0) AS BIGINT) AS total_warnings
  FROM detail WHERE machine_id IS NOT NULL AND model IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY total_warnings DESC, machine_id, model) AS INTEGER) AS position,
       machine_id, model, total_warnings
FROM totals
