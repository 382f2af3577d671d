-- Orders with their position by order id, then city (NULL last).
SELECT row_number() OVER (ORDER BY order_id, city_code ASC NULLS LAST) AS position, order_id, city_code
FROM chat_orders
