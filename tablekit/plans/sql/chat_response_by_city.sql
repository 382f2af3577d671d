-- Answered orders and mean and median response seconds per city.
WITH firsts AS (
  SELECT order_id, min({'t': message_sent_time, 'i': "index", 'from_id': from_id}) AS f
  FROM chat_messages GROUP BY order_id),
answered AS (
  SELECT m.order_id, any_value(f.f) AS f,
         min(m.message_sent_time) FILTER (WHERE m.from_id <> f.f.from_id) AS response_time
  FROM chat_messages m JOIN firsts f USING (order_id) GROUP BY m.order_id),
delays AS (
  SELECT a.order_id, c.city_code,
         CAST(epoch(date_trunc('second', response_time)) - epoch(date_trunc('second', (a.f).t)) AS BIGINT) AS s
  FROM answered a LEFT JOIN (SELECT DISTINCT order_id, city_code FROM chat_orders) c USING (order_id)
  WHERE response_time IS NOT NULL)
SELECT city_code, count(*) AS answered_orders, avg(s) AS mean_response_seconds,
       quantile_cont(CAST(s AS DOUBLE), 0.5) AS median_response_seconds
FROM delays GROUP BY city_code
