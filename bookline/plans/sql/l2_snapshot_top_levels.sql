-- The best 30 levels per side of each snapshot: a repeated price keeps its later entry, amounts at
-- or below zero are no level, and a missing or zero event time falls back to the receipt time.
WITH m AS (
  SELECT DISTINCT ON (msg_id) * FROM feed_msgs
  WHERE channel = 'l2' AND (delta IS NULL OR cardinality(delta) = 0)),
levels AS (
  SELECT msg_id, 'bid' AS side, unnest(bids) AS lv, generate_subscripts(bids, 1) AS i FROM m
  UNION ALL
  SELECT msg_id, 'ask' AS side, unnest(asks) AS lv, generate_subscripts(asks, 1) AS i FROM m),
latest AS (
  SELECT msg_id, side, lv.price AS price, arg_max(lv.amount, i) AS amount
  FROM levels GROUP BY msg_id, side, lv.price),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY msg_id, side
                               ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END) AS level
  FROM latest WHERE amount > 0)
SELECT r.msg_id,
       lower(m.exchange) AS exchange,
       m.symbol,
       r.side,
       r.price,
       r.amount,
       CAST(m.checksum AS VARCHAR) AS checksum,
       m.sequence_number AS seq_id,
       true AS is_snapshot,
       'snapshot' AS type,
       CASE WHEN m.timestamp IS NULL OR m.timestamp = 0 THEN make_timestamp(CAST(floor(m.receipt_timestamp) AS BIGINT) * 1000000 + CAST(round_even((m.receipt_timestamp - floor(m.receipt_timestamp)) * 1000000, 0) AS BIGINT))
            ELSE make_timestamp(CAST(floor(m.timestamp) AS BIGINT) * 1000000 + CAST(round_even((m.timestamp - floor(m.timestamp)) * 1000000, 0) AS BIGINT)) END AS event_ts,
       make_timestamp(CAST(floor(m.receipt_timestamp) AS BIGINT) * 1000000 + CAST(round_even((m.receipt_timestamp - floor(m.receipt_timestamp)) * 1000000, 0) AS BIGINT)) AS receipt_ts
FROM ranked r JOIN m USING (msg_id)
WHERE r.level <= 30
