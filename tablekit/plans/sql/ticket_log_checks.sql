-- Tickets that break the preconditions of the service-time metrics.
WITH typed AS (
  SELECT TICKET_ID AS ticket_id, VALUE_STATUS AS status, VALUE_PREVIOUS_VALUE AS previous_status,
         CAST(Updater_id AS BIGINT) AS updater_id,
         CAST(replace(CREATED_AT, 'T', ' ') AS TIMESTAMP) AS created_at
  FROM ticket_log),
per_ticket AS (
  SELECT ticket_id,
         count(*) FILTER (WHERE status IS NULL) AS null_status,
         count(*) FILTER (WHERE status = 'new') AS several_new,
         count(*) FILTER (WHERE previous_status = 'new') AS several_exits_from_new
  FROM typed GROUP BY ticket_id),
prev AS (
  SELECT *, lag(status) OVER w AS prev_status, row_number() OVER w AS rn
  FROM typed WINDOW w AS (PARTITION BY ticket_id ORDER BY created_at,
    CASE status WHEN 'new' THEN 0 WHEN 'open' THEN 1 WHEN 'pending' THEN 2 WHEN 'hold' THEN 3
                WHEN 'solved' THEN 4 WHEN 'closed' THEN 5 ELSE 6 END,
    status ASC NULLS FIRST, previous_status ASC NULLS FIRST, updater_id ASC NULLS FIRST))
SELECT 'null_status' AS rule, ticket_id, null_status AS violations FROM per_ticket WHERE null_status > 0
UNION ALL
SELECT 'several_new', ticket_id, several_new FROM per_ticket WHERE several_new > 1
UNION ALL
SELECT 'several_exits_from_new', ticket_id, several_exits_from_new FROM per_ticket WHERE several_exits_from_new > 1
UNION ALL
SELECT 'previous_mismatch', ticket_id, count(*) FROM prev
WHERE rn > 1 AND previous_status IS DISTINCT FROM prev_status
GROUP BY ticket_id
