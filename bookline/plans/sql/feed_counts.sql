-- Messages and rows per instrument and channel, with first and last receipt times.
SELECT lower(exchange) AS exchange, symbol, channel,
       count(DISTINCT msg_id) AS messages,
       count(*) AS rows,
       make_timestamp(CAST(floor(min(receipt_timestamp)) AS BIGINT) * 1000000 + CAST(round_even((min(receipt_timestamp) - floor(min(receipt_timestamp))) * 1000000, 0) AS BIGINT)) AS first_receipt_ts,
       make_timestamp(CAST(floor(max(receipt_timestamp)) AS BIGINT) * 1000000 + CAST(round_even((max(receipt_timestamp) - floor(max(receipt_timestamp))) * 1000000, 0) AS BIGINT)) AS last_receipt_ts
FROM feed_msgs GROUP BY lower(exchange), symbol, channel
