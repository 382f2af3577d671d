-- The stored messages, unchanged.
SELECT "index", order_id, customer_id, courier_id, from_id, order_stage, message_sent_time FROM chat_messages
