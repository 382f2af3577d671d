-- Frequency of each shop event type, most frequent first.
SELECT event_type, count(*) AS events,
       CAST(row_number() OVER (ORDER BY count(*) DESC, event_type) AS INTEGER) AS position
FROM shop_events WHERE event_type IS NOT NULL GROUP BY event_type
