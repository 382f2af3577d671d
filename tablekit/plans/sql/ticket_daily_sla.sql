-- Daily service levels: per solved day, the mean of each metric over values of
-- at least 60 minutes, rounded half up to two places (integer arithmetic on
-- microseconds, so no floating-point rounding is involved).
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
measured AS (
  SELECT *, epoch_us(created_at) - epoch_us(lag(created_at) OVER w) AS prev_us,
         lag(updater_id) OVER w AS prev_updater_id
  FROM completed
  WINDOW w AS (PARTITION BY ticket_id ORDER BY created_at,
    CASE status WHEN 'new' THEN 0 WHEN 'open' THEN 1 WHEN 'pending' THEN 2 WHEN 'hold' THEN 3
                WHEN 'solved' THEN 4 WHEN 'closed' THEN 5 ELSE 6 END,
    status ASC NULLS FIRST, previous_status ASC NULLS FIRST, updater_id ASC NULLS FIRST)),
per_ticket AS (
  SELECT ticket_id,
         min(CASE WHEN status IN ('solved', 'closed') THEN created_at END) AS solved_at,
         sum(CASE WHEN previous_status IN ('new', 'open', 'hold') THEN prev_us END) AS waiting_us,
         min(CASE WHEN previous_status = 'new' AND updater_id <> prev_updater_id THEN prev_us END) AS first_reply_us
  FROM measured GROUP BY ticket_id),
times AS (
  SELECT o.ticket_id, o.created_at, p.solved_at,
         epoch_us(p.solved_at) - epoch_us(o.created_at) AS total_us, p.waiting_us, p.first_reply_us
  FROM completed o LEFT JOIN per_ticket p USING (ticket_id)
  WHERE o.status = 'new'),
qualifying AS (
  SELECT CAST(solved_at AS DATE) AS solved_date,
         CASE WHEN total_us >= 3600000000 THEN total_us END AS t,
         CASE WHEN waiting_us >= 3600000000 THEN waiting_us END AS w,
         CASE WHEN first_reply_us >= 3600000000 THEN first_reply_us END AS f
  FROM times WHERE solved_at IS NOT NULL)
SELECT solved_date,
       CAST((200 * sum(t) + count(t) * 60000000) // (2 * count(t) * 60000000) AS DOUBLE) / 100 AS avg_total_minutes,
       CAST((200 * sum(w) + count(w) * 60000000) // (2 * count(w) * 60000000) AS DOUBLE) / 100 AS avg_waiting_minutes,
       CAST((200 * sum(f) + count(f) * 60000000) // (2 * count(f) * 60000000) AS DOUBLE) / 100 AS avg_first_reply_minutes
FROM qualifying GROUP BY solved_date
