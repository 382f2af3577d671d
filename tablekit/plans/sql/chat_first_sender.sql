-- Sender and role of the message with the smallest stored index.
SELECT "index", order_id, from_id,
       CASE WHEN from_id = customer_id THEN 'customer' ELSE 'courier' END AS sender_role
FROM chat_messages ORDER BY "index" LIMIT 1
