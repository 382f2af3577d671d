-- Feed checks with violations: repeated ids, edited ids, missing text, date disorder.
WITH per_id AS (SELECT id, count(*) AS n, count(DISTINCT coalesce(message, chr(0) || 'null')) AS texts,
                       min(date) AS lo, max(date) AS hi FROM feed_messages GROUP BY id),
ordered AS (SELECT *, max(hi) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM per_id),
checks AS (
  SELECT 'repeated_id' AS check_name, CAST(sum(n - 1) AS BIGINT) AS violations FROM per_id
  UNION ALL SELECT 'edited_id', count(*) FILTER (WHERE texts > 1) FROM per_id
  UNION ALL SELECT 'null_message', count(*) FILTER (WHERE message IS NULL) FROM feed_messages
  UNION ALL SELECT 'id_date_disorder', count(*) FILTER (WHERE lo < prior) FROM ordered)
SELECT * FROM checks WHERE violations > 0
