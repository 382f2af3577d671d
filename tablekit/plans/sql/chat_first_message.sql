-- Whole row with the smallest stored index in each order.
SELECT m.* FROM chat_messages m
JOIN (SELECT order_id, min("index") AS i FROM chat_messages GROUP BY order_id) x
  ON m.order_id = x.order_id AND m."index" = x.i
