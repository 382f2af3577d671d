-- Seconds (whole epoch seconds) from an order's first message to the first
-- message by another sender; unanswered orders are left out.
WITH firsts AS (
  SELECT order_id, min({'t': message_sent_time, 'i': "index", 'from_id': from_id, 'customer_id': customer_id}) AS f
  FROM chat_messages GROUP BY order_id),
answered AS (
  SELECT m.order_id, any_value(f.f) AS f,
         min(m.message_sent_time) FILTER (WHERE m.from_id <> f.f.from_id) AS response_time
  FROM chat_messages m JOIN firsts f USING (order_id) GROUP BY m.order_id)
SELECT order_id, f.from_id AS first_sender_id, f.t AS first_time, response_time,
       CAST(epoch(date_trunc('second', response_time)) - epoch(date_trunc('second', f.t)) AS BIGINT) AS response_seconds
FROM answered WHERE response_time IS NOT NULL
