-- One machine's sensor value per timestamp (NaN as NULL).
SELECT date, avg(CASE WHEN isfinite(sensor_data) OR isinf(sensor_data) THEN sensor_data END) AS sensor_value
FROM machine_readings WHERE machine_id = 'DM-0000101' GROUP BY date
