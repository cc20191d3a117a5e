-- combined source alerts, over the transaction topic export and the branch file lines.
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
), blines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM branch_file_lines
), bheaders AS (
  SELECT file_name,
    list_transform(regexp_extract_all(',' || CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END,
                                      ',("(?:[^"]|"")*"|[^,]*)', 1),
                   lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                  THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS header
  FROM blines WHERE line_no = 1
), bfields AS (
  SELECT b.file_name, b.line_no, b.line, h.header,
    list_transform(regexp_extract_all(',' || b.text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                   lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                  THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
  FROM blines b LEFT JOIN bheaders h USING (file_name)
  WHERE b.line_no > 1 AND b.text <> ''
), braw AS (
  SELECT file_name, line_no, line, len(fields) AS fieldCount, len(header) AS headerCount,
    list_contains(header, 'pinStatus') AS hasPin,
    CASE WHEN list_position(header, 'transactionId') <= len(fields) THEN fields[list_position(header, 'transactionId')] END AS r_transactionId,
    CASE WHEN list_position(header, 'accountId') <= len(fields) THEN fields[list_position(header, 'accountId')] END AS r_accountId,
    CASE WHEN list_position(header, 'customerId') <= len(fields) THEN fields[list_position(header, 'customerId')] END AS r_customerId,
    CASE WHEN list_position(header, 'transactionType') <= len(fields) THEN fields[list_position(header, 'transactionType')] END AS r_transactionType,
    CASE WHEN list_position(header, 'amount') <= len(fields) THEN fields[list_position(header, 'amount')] END AS r_amount,
    CASE WHEN list_position(header, 'timestamp') <= len(fields) THEN fields[list_position(header, 'timestamp')] END AS r_timestamp,
    CASE WHEN list_position(header, 'location') <= len(fields) THEN fields[list_position(header, 'location')] END AS r_location,
    CASE WHEN list_position(header, 'pinStatus') <= len(fields) THEN fields[list_position(header, 'pinStatus')] END AS r_pinStatus
  FROM bfields
), btyped AS (
  SELECT file_name AS sourceFile, line_no AS lineNo, line, fieldCount, headerCount,
    NULLIF(r_transactionId, '') AS transactionId, NULLIF(r_accountId, '') AS accountId,
    NULLIF(r_customerId, '') AS customerId, NULLIF(r_transactionType, '') AS transactionType,
    CASE WHEN regexp_full_match(r_amount, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(r_amount AS DOUBLE) END AS amount,
    NULLIF(r_timestamp, '') AS "timestamp", NULLIF(r_location, '') AS location,
    CASE WHEN hasPin THEN NULLIF(r_pinStatus, '') ELSE 'SUCCESS' END AS pinStatus
  FROM braw
), bparsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)?')
        THEN CAST(TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
      WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST("timestamp" AS TIMESTAMP)
      WHEN regexp_full_match("timestamp", '[0-9]{4}') THEN TRY_CAST("timestamp" || '-01-01' AS TIMESTAMP)
    END AS eventTime
  FROM btyped
), bjudged AS (
  SELECT *, CASE
    WHEN headerCount IS NULL OR fieldCount < headerCount THEN 'field_count'
    WHEN amount IS NULL THEN 'bad_amount'
    WHEN transactionId IS NULL OR accountId IS NULL OR customerId IS NULL OR transactionType IS NULL
      OR "timestamp" IS NULL OR location IS NULL OR pinStatus IS NULL THEN 'missing_field'
    WHEN eventTime IS NULL THEN 'bad_timestamp'
  END AS problem FROM bparsed
), all_rows AS (
  SELECT transactionId, accountId, customerId, transactionType, amount, "timestamp", location, pinStatus, eventTime FROM valid
  UNION ALL
  SELECT transactionId, accountId, customerId, transactionType, amount, "timestamp", location, pinStatus, eventTime FROM bjudged WHERE problem IS NULL
), bw AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, eventTime) AS windowStart FROM all_rows WHERE upper(transactionType) = 'WITHDRAWAL'
), g AS (
  SELECT accountId, windowStart, count(*) AS n, sum(amount) AS total, list_sort(list_distinct(list(location))) AS cities,
         count(*) FILTER (WHERE upper(pinStatus) = 'FAILED') AS f
  FROM bw GROUP BY accountId, windowStart
)
SELECT 'MULTIPLE_WITHDRAWALS' AS reason, accountId, windowStart, n AS count, total AS totalAmount, NULL::VARCHAR[] AS cities FROM g WHERE n > 3
UNION ALL
SELECT 'MULTIPLE_CITIES', accountId, windowStart, len(cities), NULL, cities FROM g WHERE len(cities) > 3
UNION ALL
SELECT 'REPEATED_FAILED_PIN', accountId, windowStart, f, NULL, NULL FROM g WHERE f > 3
