-- Mean treatments per reading for each day.
SELECT CAST(date AS DATE) AS day, avg(num_treatments) AS avg_treatments FROM machine_readings GROUP BY 1
