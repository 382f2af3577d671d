-- Events with a brand and a price strictly below the exact 95th percentile
-- (the smallest price whose cumulative share is at least 0.95).
WITH typed AS (
  SELECT CAST(substr(event_time, 1, 10) AS DATE) AS event_date, event_type, product_id, category_id,
         category_code, brand,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(price) AS DOUBLE) END AS price,
         user_id, user_session
  FROM shop_events WHERE brand IS NOT NULL),
threshold AS (SELECT quantile_disc(price, 0.95) AS v FROM typed WHERE price IS NOT NULL)
SELECT * FROM typed WHERE price < (SELECT v FROM threshold)
