-- One row per machine and day between its first and last reading; days without a value keep the last one.
WITH days AS (
  SELECT machine_id, CAST(date AS DATE) AS day, count(*) AS readings,
         avg(sensor_data) FILTER (WHERE NOT isnan(sensor_data)) AS v
  FROM machine_readings GROUP BY 1, 2),
calendar AS (
  SELECT machine_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days GROUP BY 1)
SELECT c.machine_id, c.day, coalesce(d.readings, 0) AS readings,
       last_value(d.v IGNORE NULLS) OVER (PARTITION BY c.machine_id ORDER BY c.day) AS sensor_value
FROM calendar c LEFT JOIN days d ON d.machine_id = c.machine_id AND d.day = c.day
