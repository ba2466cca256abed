-- Messages whose lower-cased exchange, symbol and channel match an enabled subscription.
SELECT * FROM (SELECT DISTINCT ON (msg_id) * FROM feed_msgs) f
WHERE EXISTS (SELECT 1 FROM feed_subscriptions s
              WHERE s.enabled AND s.exchange = lower(f.exchange) AND s.symbol = f.symbol
                AND s.channel = f.channel)
