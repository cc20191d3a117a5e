-- branch file ingest, over the branch file lines.
WITH blines AS (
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
)
SELECT sourceFile, lineNo, transactionId, accountId, customerId, transactionType, amount, "timestamp", location, pinStatus, eventTime FROM bjudged WHERE problem IS NULL
