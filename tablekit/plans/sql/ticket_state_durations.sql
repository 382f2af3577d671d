-- Minutes since the previous row of the same ticket, and that row's updater.
WITH typed AS (
  SELECT TICKET_ID AS ticket_id, VALUE_STATUS AS status, VALUE_PREVIOUS_VALUE AS previous_status,
         CAST(Updater_id AS BIGINT) AS updater_id,
         CAST(replace(CREATED_AT, 'T', ' ') AS TIMESTAMP) AS created_at
  FROM ticket_log)
SELECT ticket_id, status, previous_status, updater_id, created_at,
       (epoch_us(created_at) - epoch_us(lag(created_at) OVER w)) / 60000000.0 AS prev_minutes,
       lag(updater_id) OVER w AS prev_updater_id
FROM typed
WINDOW w AS (PARTITION BY ticket_id ORDER BY created_at,
    CASE status WHEN 'new' THEN 0 WHEN 'open' THEN 1 WHEN 'pending' THEN 2 WHEN 'hold' THEN 3
                WHEN 'solved' THEN 4 WHEN 'closed' THEN 5 ELSE 6 END,
    status ASC NULLS FIRST, previous_status ASC NULLS FIRST, updater_id ASC NULLS FIRST)
