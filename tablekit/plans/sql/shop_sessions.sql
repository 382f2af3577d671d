-- Every shopping session: span, events by type, money spent, and whether a cart was left behind.
WITH events AS (
  SELECT *, CAST(substr(event_time, 1, 19) AS TIMESTAMP) AS moment,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(price) AS DECIMAL(38, 10)) END AS amount
  FROM shop_events WHERE user_session IS NOT NULL)
SELECT user_id, user_session, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE) AS purchase_value,
       count(*) FILTER (WHERE event_type = 'cart') > 0 AND count(*) FILTER (WHERE event_type = 'purchase') = 0 AS cart_abandoned
FROM events GROUP BY 1, 2
