-- Readings (NaN as NULL) with machine details attached by a left join.
WITH readings AS (
  SELECT machine_id, date, num_treatments, num_warnings,
         CASE WHEN isfinite(hours_of_operation) OR isinf(hours_of_operation) THEN hours_of_operation END AS hours_of_operation,
         CASE WHEN isfinite(sensor_data) OR isinf(sensor_data) THEN sensor_data END AS sensor_data, alarms
  FROM machine_readings),
detail AS (
  SELECT r.*, i.manufacturer, i.location, i.model
  FROM readings r LEFT JOIN machine_info i USING (machine_id))
SELECT * FROM detail
