-- Brute-force as-of count: for every snapshot and ticket, the status of the
-- ticket's last row at or before the snapshot.
WITH typed AS (
  SELECT TICKET_ID AS ticket_id, VALUE_STATUS AS status, VALUE_PREVIOUS_VALUE AS previous_status,
         CAST(Updater_id AS BIGINT) AS updater_id,
         CAST(replace(CREATED_AT, 'T', ' ') AS TIMESTAMP) AS created_at
  FROM ticket_log),
flags AS (
  SELECT ticket_id, coalesce(bool_or(status = 'new'), false) AS has_new,
         coalesce(bool_or(status IN ('solved', 'closed')), false) AS has_end
  FROM typed GROUP BY ticket_id),
completed AS (
  SELECT ticket_id, status, previous_status, updater_id, created_at FROM typed
  UNION ALL
  SELECT ticket_id, 'new', NULL, -1, TIMESTAMP '2024-04-14 13:00:00' FROM flags WHERE NOT has_new
  UNION ALL
  SELECT ticket_id, 'solved', NULL, -1, TIMESTAMP '2024-05-01 13:00:00' FROM flags WHERE NOT has_end),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY created_at,
    CASE status WHEN 'new' THEN 0 WHEN 'open' THEN 1 WHEN 'pending' THEN 2 WHEN 'hold' THEN 3
                WHEN 'solved' THEN 4 WHEN 'closed' THEN 5 ELSE 6 END,
    status ASC NULLS FIRST, previous_status ASC NULLS FIRST, updater_id ASC NULLS FIRST) AS rn FROM completed),
grid AS (
  SELECT d + t AS snapshot_at
  FROM generate_series(TIMESTAMP '2024-04-15', TIMESTAMP '2024-04-30', INTERVAL 1 DAY) g(d),
       (VALUES (INTERVAL 0 HOUR), (INTERVAL 7 HOUR)) v(t)),
latest AS (
  SELECT g.snapshot_at, r.ticket_id, (array_agg(r.status ORDER BY r.rn DESC))[1] AS status
  FROM grid g JOIN ranked r ON r.created_at <= g.snapshot_at
  GROUP BY g.snapshot_at, r.ticket_id)
SELECT g.snapshot_at,
       count(*) FILTER (WHERE l.status = 'open') AS open_tickets,
       count(*) FILTER (WHERE l.status = 'new') AS new_tickets,
       count(*) FILTER (WHERE l.status IN ('open', 'new')) AS total_tickets
FROM grid g LEFT JOIN latest l USING (snapshot_at)
GROUP BY g.snapshot_at
