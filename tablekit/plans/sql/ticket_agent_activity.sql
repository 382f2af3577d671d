-- Per support agent (updater ids 1001 to 1200): status changes, distinct tickets,
-- first replies (out of 'new', by someone other than the previous updater) and solves.
WITH typed AS (
  SELECT TICKET_ID AS ticket_id, VALUE_STATUS AS status, VALUE_PREVIOUS_VALUE AS previous_status,
         CAST(Updater_id AS BIGINT) AS updater_id,
         CAST(replace(CREATED_AT, 'T', ' ') AS TIMESTAMP) AS created_at
  FROM ticket_log),
ordered AS (
  SELECT *, lag(updater_id) OVER (PARTITION BY ticket_id ORDER BY created_at,
      CASE status WHEN 'new' THEN 0 WHEN 'open' THEN 1 WHEN 'pending' THEN 2 WHEN 'hold' THEN 3
                  WHEN 'solved' THEN 4 WHEN 'closed' THEN 5 ELSE 6 END,
      status ASC NULLS FIRST, previous_status ASC NULLS FIRST, updater_id ASC NULLS FIRST) AS prev_updater_id
  FROM typed)
SELECT updater_id, count(*) AS transitions, count(DISTINCT ticket_id) AS tickets,
       count(*) FILTER (WHERE previous_status = 'new' AND updater_id <> prev_updater_id) AS first_replies,
       count(*) FILTER (WHERE status IN ('solved', 'closed')) AS solves
FROM ordered WHERE updater_id BETWEEN 1001 AND 1200
GROUP BY updater_id
