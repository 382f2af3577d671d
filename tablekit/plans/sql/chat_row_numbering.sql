-- Dense zero-based row index in time order, then stored index.
SELECT row_number() OVER (ORDER BY message_sent_time, "index") - 1 AS row_no, "index", order_id, message_sent_time
FROM chat_messages
