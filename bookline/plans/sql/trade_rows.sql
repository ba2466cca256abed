-- One typed row per trade message: exchange lower-cased, decimal text read as double (NULL when
-- not a number), id and type always NULL, epoch seconds rounded to the microsecond.
SELECT msg_id,
       lower(exchange) AS exchange,
       symbol,
       side,
       TRY_CAST(amount AS DOUBLE) AS amount,
       TRY_CAST(price AS DOUBLE) AS price,
       CAST(NULL AS VARCHAR) AS id,
       CAST(NULL AS VARCHAR) AS type,
       make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000 + CAST(round_even((timestamp - floor(timestamp)) * 1000000, 0) AS BIGINT)) AS event_ts,
       make_timestamp(CAST(floor(receipt_timestamp) AS BIGINT) * 1000000 + CAST(round_even((receipt_timestamp - floor(receipt_timestamp)) * 1000000, 0) AS BIGINT)) AS receipt_ts
FROM (SELECT DISTINCT ON (msg_id) * FROM feed_msgs WHERE channel = 'trades')
