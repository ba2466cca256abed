-- One typed row per ticker message; last falls back to the raw payload when missing or zero.
SELECT msg_id,
       lower(exchange) AS exchange,
       symbol,
       bid,
       ask,
       COALESCE(NULLIF(last, 0), TRY_CAST(map_extract_value(raw, 'last') AS DOUBLE)) AS last,
       make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000 + CAST(round_even((timestamp - floor(timestamp)) * 1000000, 0) AS BIGINT)) AS event_ts,
       make_timestamp(CAST(floor(receipt_timestamp) AS BIGINT) * 1000000 + CAST(round_even((receipt_timestamp - floor(receipt_timestamp)) * 1000000, 0) AS BIGINT)) AS receipt_ts
FROM (SELECT DISTINCT ON (msg_id) * FROM feed_msgs WHERE channel = 'ticker')
