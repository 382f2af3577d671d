-- Per column of the readings: type, rows, non-null, null and NaN counts.
WITH s AS (
  SELECT count(*) AS rows, count(machine_id) AS c1, count(date) AS c2, count(num_treatments) AS c3,
         count(num_warnings) AS c4, count(hours_of_operation) AS c5, count(sensor_data) AS c6, count(alarms) AS c7,
         count(*) FILTER (WHERE NOT isfinite(hours_of_operation) AND NOT isinf(hours_of_operation)) AS n5, count(*) FILTER (WHERE NOT isfinite(sensor_data) AND NOT isinf(sensor_data)) AS n6
  FROM machine_readings)
SELECT * FROM (
  SELECT 1 AS ordinal, 'machine_id' AS column_name, 'string' AS data_type, rows, c1 AS non_null, rows - c1 AS nulls, 0 AS nans FROM s
  UNION ALL SELECT 2, 'date', 'timestamp_ntz', rows, c2, rows - c2, 0 FROM s
  UNION ALL SELECT 3, 'num_treatments', 'bigint', rows, c3, rows - c3, 0 FROM s
  UNION ALL SELECT 4, 'num_warnings', 'bigint', rows, c4, rows - c4, 0 FROM s
  UNION ALL SELECT 5, 'hours_of_operation', 'double', rows, c5, rows - c5, n5 FROM s
  UNION ALL SELECT 6, 'sensor_data', 'double', rows, c6, rows - c6, n6 FROM s
  UNION ALL SELECT 7, 'alarms', 'string', rows, c7, rows - c7, 0 FROM s)
