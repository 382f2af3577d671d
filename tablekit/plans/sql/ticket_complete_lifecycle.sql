-- The typed log plus added opening and closing rows.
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
  SELECT ticket_id, 'solved', NULL, -1, TIMESTAMP '2024-05-01 13:00:00' FROM flags WHERE NOT has_end)
SELECT * FROM completed
