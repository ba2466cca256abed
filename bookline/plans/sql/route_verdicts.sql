-- Route check of every message: exchange lower-cased and checked first, then the kind.
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id, lower(exchange) AS exchange, channel AS kind
           FROM feed_msgs),
r AS (SELECT *, CASE WHEN exchange IS NULL OR exchange NOT IN ('binance', 'okx') THEN 'exchange'
                     WHEN kind IS NULL OR kind NOT IN ('trades', 'l2', 'ticker', 'factors')
                     THEN 'kind' END AS reason FROM m)
SELECT msg_id, exchange, kind, reason IS NULL AS valid, reason FROM r
