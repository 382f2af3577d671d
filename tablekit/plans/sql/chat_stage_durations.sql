-- First and last message of each order stage and the whole seconds between them.
SELECT order_id, order_stage, min(message_sent_time) AS first_time, max(message_sent_time) AS last_time,
       CAST(floor(epoch(max(message_sent_time))) - floor(epoch(min(message_sent_time))) AS BIGINT) AS stage_seconds
FROM chat_messages WHERE order_stage IS NOT NULL GROUP BY 1, 2
