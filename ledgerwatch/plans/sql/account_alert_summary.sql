-- account alert summary, over the transaction topic export.
WITH raw AS (
  SELECT landing_file, kafka_partition, kafka_offset, msg_key, payload, broker_time,
         decode(payload) AS txt
  FROM txn_messages
), obj AS (
  SELECT *, COALESCE(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_obj FROM raw
), fields AS (
  SELECT *,
    CASE WHEN is_obj THEN
      CASE WHEN json_type(txt, '$.transactionId') = 'VARCHAR' THEN json_extract_string(txt, '$.transactionId')
           WHEN json_type(txt, '$.transactionId') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(txt, '$.transactionId') END END AS transactionId,
    CASE WHEN is_obj THEN
      CASE WHEN json_type(txt, '$.accountId') = 'VARCHAR' THEN json_extract_string(txt, '$.accountId')
           WHEN json_type(txt, '$.accountId') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(txt, '$.accountId') END END AS accountId,
    CASE WHEN is_obj THEN
      CASE WHEN json_type(txt, '$.customerId') = 'VARCHAR' THEN json_extract_string(txt, '$.customerId')
           WHEN json_type(txt, '$.customerId') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(txt, '$.customerId') END END AS customerId,
    CASE WHEN is_obj THEN
      CASE WHEN json_type(txt, '$.transactionType') = 'VARCHAR' THEN json_extract_string(txt, '$.transactionType')
           WHEN json_type(txt, '$.transactionType') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(txt, '$.transactionType') END END AS transactionType,
    CASE WHEN is_obj THEN
      CASE WHEN json_type(txt, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(txt, '$.amount') AS DOUBLE)
           WHEN json_type(txt, '$.amount') = 'VARCHAR' AND json_extract_string(txt, '$.amount') IN ('NaN', 'Infinity', '-Infinity')
             THEN CAST(json_extract_string(txt, '$.amount') AS DOUBLE) END END AS amount,
    CASE WHEN is_obj THEN
      CASE WHEN json_type(txt, '$.timestamp') = 'VARCHAR' THEN json_extract_string(txt, '$.timestamp')
           WHEN json_type(txt, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(txt, '$.timestamp') END END AS "timestamp",
    CASE WHEN is_obj THEN
      CASE WHEN json_type(txt, '$.location') = 'VARCHAR' THEN json_extract_string(txt, '$.location')
           WHEN json_type(txt, '$.location') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(txt, '$.location') END END AS location,
    CASE WHEN is_obj THEN
      CASE WHEN json_type(txt, '$.pinStatus') = 'VARCHAR' THEN json_extract_string(txt, '$.pinStatus')
           WHEN json_type(txt, '$.pinStatus') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(txt, '$.pinStatus') END END AS pinStatus
  FROM obj
), parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)?')
        THEN CAST(TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
      WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST("timestamp" AS TIMESTAMP)
      WHEN regexp_full_match("timestamp", '[0-9]{4}') THEN TRY_CAST("timestamp" || '-01-01' AS TIMESTAMP)
    END AS eventTime
  FROM fields
), valid AS (
  SELECT * FROM parsed
  WHERE transactionId IS NOT NULL AND accountId IS NOT NULL AND customerId IS NOT NULL AND transactionType IS NOT NULL
    AND amount IS NOT NULL AND "timestamp" IS NOT NULL AND location IS NOT NULL AND pinStatus IS NOT NULL AND eventTime IS NOT NULL
), withdrawal AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, eventTime) AS windowStart FROM valid WHERE upper(transactionType) = 'WITHDRAWAL'
)
SELECT accountId, reason, count(*) AS alerts, min(alertTime) AS firstAlertTime, max(alertTime) AS lastAlertTime
FROM (
  SELECT DISTINCT accountId, 'HIGH_VALUE_WITHDRAWAL' AS reason, "timestamp", transactionId, eventTime AS alertTime
  FROM withdrawal WHERE amount > 50000 OR isnan(amount)
  UNION ALL
  SELECT accountId, r.reason, NULL, NULL, windowStart FROM (
    SELECT accountId, windowStart, count(*) AS n, count(DISTINCT location) AS c,
           count(*) FILTER (WHERE upper(pinStatus) = 'FAILED') AS f
    FROM withdrawal GROUP BY accountId, windowStart) g,
  LATERAL (SELECT unnest(list_filter([CASE WHEN g.n > 3 THEN 'MULTIPLE_WITHDRAWALS' END,
                                      CASE WHEN g.c > 3 THEN 'MULTIPLE_CITIES' END,
                                      CASE WHEN g.f > 3 THEN 'REPEATED_FAILED_PIN' END], lambda x: x IS NOT NULL)) AS reason) r
) a
GROUP BY accountId, reason
