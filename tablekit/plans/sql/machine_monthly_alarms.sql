-- Readings with an alarm and the most frequent alarm code per machine and month.
WITH codes AS (
  SELECT machine_id, CAST(date_trunc('month', date) AS DATE) AS month, alarms, count(alarms) AS n FROM machine_readings GROUP BY 1, 2, 3)
SELECT machine_id, month, CAST(sum(n) AS BIGINT) AS alarm_readings,
       first(alarms ORDER BY n DESC, alarms) FILTER (WHERE alarms IS NOT NULL) AS top_alarm
FROM codes GROUP BY 1, 2
