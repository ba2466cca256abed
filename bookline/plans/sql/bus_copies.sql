-- One row per bus message_id with its topic and how many bus rows carry it.
SELECT message_id, any_value(topic) AS topic, count(*) AS copies FROM bus_messages GROUP BY message_id
