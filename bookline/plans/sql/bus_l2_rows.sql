-- L2 rows as the bus loads them: every row of the two l2 topics whose value is a JSON object,
-- redelivered copies included; members read by the l2 table's types, anything else NULL.
SELECT message_id,
       value->>'$.exchange' AS exchange,
       value->>'$.symbol' AS symbol,
       value->>'$.side' AS side,
       CASE WHEN json_type(value, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(value, '$.price') AS DOUBLE) END AS price,
       CASE WHEN json_type(value, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(value, '$.amount') AS DOUBLE) END AS amount,
       value->>'$.checksum' AS checksum,
       CASE WHEN json_type(value, '$.seq_id') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(value, '$.seq_id') AS BIGINT) END AS seq_id,
       CASE WHEN json_type(value, '$.is_snapshot') = 'BOOLEAN'
            THEN CAST(json_extract(value, '$.is_snapshot') AS BOOLEAN) END AS is_snapshot,
       value->>'$.type' AS type,
       make_timestamp(epoch_us(TRY_CAST(value->>'$.event_ts' AS TIMESTAMPTZ))) AS event_ts,
       make_timestamp(epoch_us(TRY_CAST(value->>'$.receipt_ts' AS TIMESTAMPTZ))) AS receipt_ts,
       make_timestamp(epoch_us(TRY_CAST(value->>'$.ingest_ts' AS TIMESTAMPTZ))) AS ingest_ts
FROM bus_messages
WHERE topic IN ('crypto.binance.l2', 'crypto.okx.l2')
  AND json_valid(value) AND json_type(value) = 'OBJECT'
