-- Newest L2 against newest trade per instrument, over the rows the bus loads (copies included).
WITH b AS (
  SELECT topic, value->>'$.exchange' AS exchange, value->>'$.symbol' AS symbol,
         make_timestamp(epoch_us(TRY_CAST(value->>'$.event_ts' AS TIMESTAMPTZ))) AS event_ts
  FROM bus_messages
  WHERE topic IN ('crypto.binance.l2', 'crypto.okx.l2', 'crypto.binance.trades', 'crypto.okx.trades')
    AND json_valid(value) AND json_type(value) = 'OBJECT'),
l2 AS (SELECT exchange, symbol, max(event_ts) AS max_l2_ts FROM b
       WHERE topic LIKE '%.l2' GROUP BY exchange, symbol),
tr AS (SELECT exchange, symbol, max(event_ts) AS max_trade_ts FROM b
       WHERE topic LIKE '%.trades' GROUP BY exchange, symbol)
SELECT l2.exchange, l2.symbol, max_l2_ts, max_trade_ts,
       (epoch_us(max_l2_ts) - epoch_us(max_trade_ts)) // 1000 AS lag_ms
FROM l2 JOIN tr ON l2.exchange IS NOT DISTINCT FROM tr.exchange
               AND l2.symbol IS NOT DISTINCT FROM tr.symbol
