-- Per brand: views, carts, removals, purchases, distinct buyers and purchases per view.
SELECT brand,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removals,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') > 0
            THEN count(*) FILTER (WHERE event_type = 'purchase') / count(*) FILTER (WHERE event_type = 'view') END
         AS purchases_per_view
FROM shop_events WHERE brand IS NOT NULL GROUP BY brand
