-- Rows and repeated rows of each subject table.
SELECT 'shop_events' AS table_name, (SELECT count(*) FROM shop_events) AS rows,
       (SELECT count(*) FROM shop_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_events)) AS duplicates
UNION ALL SELECT 'machine_readings', (SELECT count(*) FROM machine_readings),
       (SELECT count(*) FROM machine_readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_readings))
UNION ALL SELECT 'ticket_log', (SELECT count(*) FROM ticket_log),
       (SELECT count(*) FROM ticket_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_log))
UNION ALL SELECT 'chat_messages', (SELECT count(*) FROM chat_messages),
       (SELECT count(*) FROM chat_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_messages))
UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases),
       (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases))
UNION ALL SELECT 'cloud_usage', (SELECT count(*) FROM cloud_usage),
       (SELECT count(*) FROM cloud_usage) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cloud_usage))
UNION ALL SELECT 'feed_messages', (SELECT count(*) FROM feed_messages),
       (SELECT count(*) FROM feed_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_messages))
