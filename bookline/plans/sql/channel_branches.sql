-- Which transform each message feeds: trades and ticker their own, L2 both l2 and factors.
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id, channel FROM feed_msgs)
SELECT msg_id, 'trades' AS branch FROM m WHERE channel = 'trades'
UNION ALL SELECT msg_id, 'ticker' FROM m WHERE channel = 'ticker'
UNION ALL SELECT msg_id, 'l2' FROM m WHERE channel = 'l2'
UNION ALL SELECT msg_id, 'factors' FROM m WHERE channel = 'l2'
