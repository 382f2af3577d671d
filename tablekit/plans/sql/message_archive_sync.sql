-- First load into an empty archive: keyword messages of the last 31 days before
-- the feed's latest date, one version per id (the text that sorts last).
WITH selected AS (
  SELECT * FROM feed_messages
  WHERE lower(message) LIKE '%btc%' AND id > 0
    AND date >= (SELECT max(date) FROM feed_messages) - INTERVAL 31 DAY)
SELECT id, arg_max(date, message) AS date, max(message) AS message FROM selected GROUP BY id
