-- Summary statistics of each numeric reading column (NaN as NULL).
WITH readings AS (
  SELECT machine_id, date, num_treatments, num_warnings,
         CASE WHEN isfinite(hours_of_operation) OR isinf(hours_of_operation) THEN hours_of_operation END AS hours_of_operation,
         CASE WHEN isfinite(sensor_data) OR isinf(sensor_data) THEN sensor_data END AS sensor_data, alarms
  FROM machine_readings),
cols AS (
  SELECT 'num_treatments' AS column_name, CAST(num_treatments AS DOUBLE) AS v FROM readings
  UNION ALL SELECT 'num_warnings', CAST(num_warnings AS DOUBLE) FROM readings
  UNION ALL SELECT 'hours_of_operation', hours_of_operation FROM readings
  UNION ALL SELECT 'sensor_data', sensor_data FROM readings)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM cols GROUP BY column_name
