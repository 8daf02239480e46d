-- Rent and fee ranges of priced in-scope listings, validated and parsed.
WITH scope AS (
  SELECT id, price_range FROM property
  WHERE zip IN (75252, 75080, 75082, 75074, 75093)
    AND price_range IS NOT NULL AND NOT starts_with(price_range, '0-0')),
raw AS (
  SELECT 'rent' AS source, id AS property, price_range AS raw FROM scope
  UNION ALL
  SELECT 'fee', e.property, e.cost FROM expenses e WHERE e.property IN (SELECT id FROM scope)),
parsed AS (
  SELECT source, property, raw,
         CASE WHEN regexp_full_match(raw, '\+?([0-9]+)-\+?([0-9]+)-*')
              THEN TRY_CAST(regexp_extract(raw, '^\+?([0-9]+)-\+?([0-9]+)-*$', 1) AS INTEGER) END AS lo,
         CASE WHEN regexp_full_match(raw, '\+?([0-9]+)-\+?([0-9]+)-*')
              THEN TRY_CAST(regexp_extract(raw, '^\+?([0-9]+)-\+?([0-9]+)-*$', 2) AS INTEGER) END AS hi
  FROM raw)
SELECT source, property, raw,
       coalesce(lo IS NOT NULL AND hi IS NOT NULL, false) AS valid,
       CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN lo END AS lo,
       CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN hi END AS hi
FROM parsed
