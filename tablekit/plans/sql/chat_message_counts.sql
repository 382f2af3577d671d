-- Messages per customer and order.
SELECT customer_id, order_id, count(*) AS messages FROM chat_messages GROUP BY customer_id, order_id
