-- alert batch counts, over the alert cell export.
WITH cur AS (
  SELECT row_key, family, qualifier, arg_max(cell_value, cell_ts) AS v
  FROM alert_cells GROUP BY row_key, family, qualifier
), wide AS (
  SELECT row_key,
    max(v) FILTER (WHERE family = 'transaction' AND qualifier = 'accountId') AS accountId,
    max(v) FILTER (WHERE family = 'fraud' AND qualifier = 'reason') AS reason,
    max(v) FILTER (WHERE family = 'transaction' AND qualifier = 'timestamp') AS "timestamp",
    max(v) FILTER (WHERE family = 'fraud' AND qualifier = 'detectedAt') AS detectedAt,
    max(v) FILTER (WHERE family = 'fraud' AND qualifier = 'batchId') AS batchId,
    max(v) FILTER (WHERE family = 'transaction' AND qualifier = 'transactionId') AS transactionId,
    max(v) FILTER (WHERE family = 'transaction' AND qualifier = 'customerId') AS customerId,
    max(v) FILTER (WHERE family = 'transaction' AND qualifier = 'transactionType') AS transactionType,
    max(v) FILTER (WHERE family = 'transaction' AND qualifier = 'location') AS location,
    max(v) FILTER (WHERE family = 'transaction' AND qualifier = 'pinStatus') AS pinStatus,
    max(v) FILTER (WHERE family = 'transaction' AND qualifier = 'amount') AS amount,
    max(v) FILTER (WHERE family = 'fraud' AND qualifier = 'withdrawalCount') AS withdrawalCount,
    max(v) FILTER (WHERE family = 'fraud' AND qualifier = 'totalAmount') AS totalAmount,
    max(v) FILTER (WHERE family = 'fraud' AND qualifier = 'cityCount') AS cityCount,
    max(v) FILTER (WHERE family = 'fraud' AND qualifier = 'cities') AS cities,
    max(v) FILTER (WHERE family = 'fraud' AND qualifier = 'failedPinAttempts') AS failedPinAttempts
  FROM cur GROUP BY row_key
), typed AS (
  SELECT row_key AS rowKey, accountId, reason,
    CASE
      WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)?')
        THEN CAST(TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
      WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST("timestamp" AS TIMESTAMP)
      WHEN regexp_full_match("timestamp", '[0-9]{4}') THEN TRY_CAST("timestamp" || '-01-01' AS TIMESTAMP)
    END AS alertTime,
    "timestamp",
    CASE WHEN regexp_full_match(detectedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
      THEN CAST(TRY_CAST(detectedAt AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS detectedAt,
    CASE WHEN regexp_full_match(batchId, '[+-]?[0-9]+') THEN TRY_CAST(batchId AS BIGINT) END AS batchId,
    transactionId, customerId, transactionType, location, pinStatus,
    CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity') THEN TRY_CAST(amount AS DOUBLE) END AS amount,
    CASE WHEN regexp_full_match(withdrawalCount, '[+-]?[0-9]+') THEN TRY_CAST(withdrawalCount AS BIGINT) END AS withdrawalCount,
    CASE WHEN regexp_full_match(totalAmount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity') THEN TRY_CAST(totalAmount AS DOUBLE) END AS totalAmount,
    CASE WHEN regexp_full_match(cityCount, '[+-]?[0-9]+') THEN TRY_CAST(cityCount AS BIGINT) END AS cityCount,
    list_sort(string_split(cities, ',')) AS cities,
    CASE WHEN regexp_full_match(failedPinAttempts, '[+-]?[0-9]+') THEN TRY_CAST(failedPinAttempts AS BIGINT) END AS failedPinAttempts
  FROM wide
)
SELECT reason, batchId, count(DISTINCT rowKey) AS alerts FROM typed GROUP BY reason, batchId
