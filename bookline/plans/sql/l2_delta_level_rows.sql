-- Every level listed in a delta message; the key exactly 'bid' is the bid side, any other the ask.
WITH m AS (
  SELECT DISTINCT ON (msg_id) * FROM feed_msgs
  WHERE channel = 'l2' AND delta IS NOT NULL AND cardinality(delta) > 0),
e AS (SELECT m.*, unnest(map_entries(delta)) AS e FROM m),
l AS (SELECT e.*, unnest(e.e.value) AS lv FROM e)
SELECT msg_id,
       lower(exchange) AS exchange,
       symbol,
       CASE WHEN e.key = 'bid' THEN 'bid' ELSE 'ask' END AS side,
       lv.price AS price,
       lv.amount AS amount,
       CAST(checksum AS VARCHAR) AS checksum,
       sequence_number AS seq_id,
       false AS is_snapshot,
       'delta' AS type,
       make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000 + CAST(round_even((timestamp - floor(timestamp)) * 1000000, 0) AS BIGINT)) AS event_ts,
       make_timestamp(CAST(floor(receipt_timestamp) AS BIGINT) * 1000000 + CAST(round_even((receipt_timestamp - floor(receipt_timestamp)) * 1000000, 0) AS BIGINT)) AS receipt_ts
FROM l
