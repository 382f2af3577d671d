-- Distinct ids whose message contains the keyword, ignoring case.
SELECT id, arg_max(date, message) AS date, max(message) AS message
FROM feed_messages WHERE lower(message) LIKE '%btc%' GROUP BY id
