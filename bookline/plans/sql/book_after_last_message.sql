-- Each instrument's full book after its last L2 message: per level, the latest update since
-- the instrument's last snapshot (later entries win within a message); amounts above zero only.
WITH m AS (
  SELECT DISTINCT ON (msg_id) *, lower(exchange) AS ex,
         (delta IS NULL OR cardinality(delta) = 0) AS snap
  FROM feed_msgs WHERE channel = 'l2'),
entries AS (
  SELECT msg_id, ex, symbol, unnest(map_entries(delta)) AS e,
         generate_subscripts(map_entries(delta), 1) AS ei
  FROM m WHERE NOT snap),
updates AS (
  SELECT msg_id, ex, symbol, 'bid' AS side, unnest(bids) AS lv,
         CAST(generate_subscripts(bids, 1) AS BIGINT) AS seq FROM m WHERE snap
  UNION ALL
  SELECT msg_id, ex, symbol, 'ask' AS side, unnest(asks) AS lv,
         CAST(generate_subscripts(asks, 1) AS BIGINT) AS seq FROM m WHERE snap
  UNION ALL
  SELECT msg_id, ex, symbol, CASE WHEN e.key = 'bid' THEN 'bid' ELSE 'ask' END AS side,
         unnest(e.value) AS lv,
         CAST(ei AS BIGINT) * 1000000 + generate_subscripts(e.value, 1) AS seq FROM entries),
last_snapshot AS (SELECT ex, symbol, max(msg_id) AS ls FROM m WHERE snap GROUP BY ex, symbol),
since AS (
  SELECT u.* FROM updates u LEFT JOIN last_snapshot s
    ON u.ex = s.ex AND u.symbol IS NOT DISTINCT FROM s.symbol
  WHERE s.ls IS NULL OR u.msg_id >= s.ls),
latest AS (
  SELECT ex, symbol, side, lv.price AS price, amount FROM (
    SELECT *, lv.amount AS amount, row_number() OVER (
      PARTITION BY ex, symbol, side, lv.price ORDER BY msg_id DESC, seq DESC) AS rn
    FROM since) WHERE rn = 1),
as_of AS (SELECT ex, symbol, max(msg_id) AS as_of_msg_id FROM m GROUP BY ex, symbol),
book AS (
  SELECT l.ex AS exchange, l.symbol, l.side, l.price, l.amount, a.as_of_msg_id
  FROM latest l JOIN as_of a ON l.ex = a.ex AND l.symbol IS NOT DISTINCT FROM a.symbol
  WHERE l.amount > 0)
SELECT exchange, symbol, side, price, amount, as_of_msg_id FROM book
