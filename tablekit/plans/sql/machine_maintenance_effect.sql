-- Readings, and those with an alarm, in the week before and after each maintenance, per type.
WITH near AS (
  SELECT m.maintenance_type, r.alarms, r.date >= m.date AS later
  FROM maintenance_log m JOIN machine_readings r
    ON r.machine_id = m.machine_id AND r.date >= m.date - INTERVAL 7 DAY AND r.date < m.date + INTERVAL 7 DAY),
counts AS (
  SELECT maintenance_type, count(*) FILTER (WHERE NOT later) AS rb, count(alarms) FILTER (WHERE NOT later) AS ab,
         count(*) FILTER (WHERE later) AS ra, count(alarms) FILTER (WHERE later) AS aa
  FROM near GROUP BY 1)
SELECT t.maintenance_type, t.n AS maintenances, coalesce(rb, 0) AS readings_before, coalesce(ab, 0) AS alarms_before,
       CASE WHEN rb > 0 THEN ab / rb END AS alarm_share_before, coalesce(ra, 0) AS readings_after,
       coalesce(aa, 0) AS alarms_after, CASE WHEN ra > 0 THEN aa / ra END AS alarm_share_after
FROM (SELECT maintenance_type, count(*) AS n FROM maintenance_log GROUP BY 1) t LEFT JOIN counts USING (maintenance_type)
