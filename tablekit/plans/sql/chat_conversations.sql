-- One summary row per order: the delay runs to the first message by another sender.
WITH firsts AS (
  SELECT order_id, min({'t': message_sent_time, 'i': "index", 'from_id': from_id, 'customer_id': customer_id}) AS f
  FROM chat_messages GROUP BY order_id),
per_order AS (
  SELECT m.order_id, any_value(f.f) AS f,
         min(m.message_sent_time) FILTER (WHERE m.from_id = m.courier_id) AS first_courier_time,
         min(m.message_sent_time) FILTER (WHERE m.from_id = m.customer_id) AS first_customer_time,
         count(*) FILTER (WHERE m.from_id = m.courier_id AND TRUE) AS courier_messages,
         count(*) FILTER (WHERE m.from_id = m.customer_id AND TRUE) AS customer_messages,
         max(m.message_sent_time) AS last_message_time,
         (array_agg(m.order_stage ORDER BY m.message_sent_time DESC, m."index" DESC))[1] AS last_message_order_stage,
         min(m.message_sent_time) FILTER (WHERE m.from_id <> f.f.from_id) AS response_time
  FROM chat_messages m JOIN firsts f USING (order_id) GROUP BY m.order_id),
cities AS (SELECT order_id, min(city_code) AS city_code FROM chat_orders GROUP BY 1)
SELECT p.order_id, c.city_code, first_courier_time, first_customer_time, courier_messages, customer_messages,
       CASE WHEN f.from_id = f.customer_id THEN 'customer' ELSE 'courier' END AS first_message_by,
       f.t AS conversation_started_at,
       CAST(epoch(date_trunc('second', response_time)) - epoch(date_trunc('second', f.t)) AS BIGINT) AS first_response_seconds,
       last_message_time, last_message_order_stage
FROM per_order p LEFT JOIN cities c USING (order_id)
