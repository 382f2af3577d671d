-- Orders with their position by city (NULL last), then order id.
SELECT row_number() OVER (ORDER BY city_code ASC NULLS LAST, order_id) AS position, order_id, city_code
FROM chat_orders
