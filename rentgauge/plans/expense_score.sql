-- max(L)/L + max(H)/H over rent-plus-fee totals, IEEE division.
WITH scope AS (
  SELECT id, price_range FROM property
  WHERE zip IN (75252, 75080, 75082, 75074, 75093)
    AND price_range IS NOT NULL AND NOT starts_with(price_range, '0-0')),
raw AS (
  SELECT 'rent' AS source, id AS property, price_range AS raw FROM scope
  UNION ALL
  SELECT 'fee', e.property, e.cost FROM expenses e WHERE e.property IN (SELECT id FROM scope)),
parsed AS (
  SELECT source, property,
         CASE WHEN regexp_full_match(raw, '\+?([0-9]+)-\+?([0-9]+)-*')
              THEN TRY_CAST(regexp_extract(raw, '^\+?([0-9]+)-\+?([0-9]+)-*$', 1) AS INTEGER) END AS lo,
         CASE WHEN regexp_full_match(raw, '\+?([0-9]+)-\+?([0-9]+)-*')
              THEN TRY_CAST(regexp_extract(raw, '^\+?([0-9]+)-\+?([0-9]+)-*$', 2) AS INTEGER) END AS hi
  FROM raw),
ok AS (SELECT * FROM parsed WHERE lo IS NOT NULL AND hi IS NOT NULL),
t AS (SELECT property, CAST(sum(lo) AS DOUBLE) AS l, CAST(sum(hi) AS DOUBLE) AS h FROM ok
      WHERE property IN (SELECT property FROM ok WHERE source = 'rent') GROUP BY property)
SELECT property, (SELECT max(l) FROM t) / l + (SELECT max(h) FROM t) / h AS score FROM t
