-- One row per msg_id with its channel and how many feed rows carry it.
SELECT msg_id, any_value(channel) AS channel, count(*) AS copies FROM feed_msgs GROUP BY msg_id
