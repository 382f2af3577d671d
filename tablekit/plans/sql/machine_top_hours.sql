-- Five machines with the most operating hours, with manufacturer and location.
WITH readings AS (
  SELECT machine_id, date, num_treatments, num_warnings,
         CASE WHEN isfinite(hours_of_operation) OR isinf(hours_of_operation) THEN hours_of_operation END AS hours_of_operation,
         CASE WHEN isfinite(sensor_data) OR isinf(sensor_data) THEN sensor_data END AS sensor_data, alarms
  FROM machine_readings),
detail AS (
  SELECT r.*, i.manufacturer, i.location, i.model
  FROM readings r LEFT JOIN machine_info i USING (machine_id)),
totals AS (
  SELECT machine_id, manufacturer, location,
         CAST(sum(CAST(hours_of_operation AS DECIMAL(38, 10))) AS DOUBLE) AS total_hours
  FROM detail GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY total_hours DESC NULLS LAST, machine_id ASC NULLS LAST,
            manufacturer ASC NULLS LAST, location ASC NULLS LAST) AS INTEGER) AS rank,
       machine_id, manufacturer, location, total_hours
FROM totals
ORDER BY total_hours DESC NULLS LAST, machine_id ASC NULLS LAST, manufacturer ASC NULLS LAST, location ASC NULLS LAST
LIMIT 5
