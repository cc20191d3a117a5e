-- stored alert problems, over the alert cell export.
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
), w AS (SELECT row_key AS rowKey, * EXCLUDE (row_key) FROM wide)
SELECT DISTINCT rowKey, problem FROM (
SELECT rowKey, 'missing:transaction:accountId' AS problem FROM w WHERE (TRUE) AND accountId IS NULL
UNION ALL
SELECT rowKey, 'missing:transaction:timestamp' AS problem FROM w WHERE (TRUE) AND "timestamp" IS NULL
UNION ALL
SELECT rowKey, 'missing:fraud:reason' AS problem FROM w WHERE (TRUE) AND reason IS NULL
UNION ALL
SELECT rowKey, 'missing:fraud:detectedAt' AS problem FROM w WHERE (TRUE) AND detectedAt IS NULL
UNION ALL
SELECT rowKey, 'missing:fraud:batchId' AS problem FROM w WHERE (TRUE) AND batchId IS NULL
UNION ALL
SELECT rowKey, 'missing:transaction:transactionId' AS problem FROM w WHERE (reason = 'HIGH_VALUE_WITHDRAWAL') AND transactionId IS NULL
UNION ALL
SELECT rowKey, 'missing:transaction:customerId' AS problem FROM w WHERE (reason = 'HIGH_VALUE_WITHDRAWAL') AND customerId IS NULL
UNION ALL
SELECT rowKey, 'missing:transaction:transactionType' AS problem FROM w WHERE (reason = 'HIGH_VALUE_WITHDRAWAL') AND transactionType IS NULL
UNION ALL
SELECT rowKey, 'missing:transaction:amount' AS problem FROM w WHERE (reason = 'HIGH_VALUE_WITHDRAWAL') AND amount IS NULL
UNION ALL
SELECT rowKey, 'missing:transaction:location' AS problem FROM w WHERE (reason = 'HIGH_VALUE_WITHDRAWAL') AND location IS NULL
UNION ALL
SELECT rowKey, 'missing:transaction:pinStatus' AS problem FROM w WHERE (reason = 'HIGH_VALUE_WITHDRAWAL') AND pinStatus IS NULL
UNION ALL
SELECT rowKey, 'missing:fraud:withdrawalCount' AS problem FROM w WHERE (reason = 'MULTIPLE_WITHDRAWALS') AND withdrawalCount IS NULL
UNION ALL
SELECT rowKey, 'missing:fraud:totalAmount' AS problem FROM w WHERE (reason = 'MULTIPLE_WITHDRAWALS') AND totalAmount IS NULL
UNION ALL
SELECT rowKey, 'missing:fraud:cityCount' AS problem FROM w WHERE (reason = 'MULTIPLE_CITIES') AND cityCount IS NULL
UNION ALL
SELECT rowKey, 'missing:fraud:cities' AS problem FROM w WHERE (reason = 'MULTIPLE_CITIES') AND cities IS NULL
UNION ALL
SELECT rowKey, 'missing:fraud:failedPinAttempts' AS problem FROM w WHERE (reason = 'REPEATED_FAILED_PIN') AND failedPinAttempts IS NULL
UNION ALL
SELECT rowKey, 'unparseable:amount' FROM w WHERE amount IS NOT NULL AND (NOT regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity') OR TRY_CAST(amount AS DOUBLE) IS NULL)
UNION ALL
SELECT rowKey, 'unparseable:detectedAt' FROM w WHERE detectedAt IS NOT NULL AND (NOT regexp_full_match(detectedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})') OR TRY_CAST(detectedAt AS TIMESTAMPTZ) IS NULL)
UNION ALL
SELECT rowKey, 'unparseable:batchId' FROM w WHERE batchId IS NOT NULL AND (NOT regexp_full_match(batchId, '[+-]?[0-9]+') OR TRY_CAST(batchId AS BIGINT) IS NULL)
UNION ALL
SELECT rowKey, 'unparseable:withdrawalCount' FROM w WHERE withdrawalCount IS NOT NULL AND (NOT regexp_full_match(withdrawalCount, '[+-]?[0-9]+') OR TRY_CAST(withdrawalCount AS BIGINT) IS NULL)
UNION ALL
SELECT rowKey, 'unparseable:totalAmount' FROM w WHERE totalAmount IS NOT NULL AND (NOT regexp_full_match(totalAmount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity') OR TRY_CAST(totalAmount AS DOUBLE) IS NULL)
UNION ALL
SELECT rowKey, 'unparseable:cityCount' FROM w WHERE cityCount IS NOT NULL AND (NOT regexp_full_match(cityCount, '[+-]?[0-9]+') OR TRY_CAST(cityCount AS BIGINT) IS NULL)
UNION ALL
SELECT rowKey, 'unparseable:failedPinAttempts' FROM w WHERE failedPinAttempts IS NOT NULL AND (NOT regexp_full_match(failedPinAttempts, '[+-]?[0-9]+') OR TRY_CAST(failedPinAttempts AS BIGINT) IS NULL)
UNION ALL
SELECT rowKey, 'unknown_account' FROM w WHERE accountId = 'UNKNOWN'
UNION ALL
SELECT rowKey, 'unknown_reason' FROM w WHERE reason IS NOT NULL AND reason NOT IN ('HIGH_VALUE_WITHDRAWAL', 'MULTIPLE_WITHDRAWALS', 'MULTIPLE_CITIES', 'REPEATED_FAILED_PIN')
UNION ALL
SELECT rowKey, 'city_count' FROM w WHERE cities IS NOT NULL AND regexp_full_match(cityCount, '[+-]?[0-9]+') AND TRY_CAST(cityCount AS BIGINT) <> len(string_split(cities, ','))
) p
