-- Fees' part of the upper monthly cost per priced in-scope listing.
WITH scope AS (
  SELECT id, zip, price_range FROM property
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
rent AS (SELECT property, hi AS rent_hi FROM ok WHERE source = 'rent'),
fees AS (SELECT property, sum(hi) AS hi FROM ok WHERE source = 'fee' GROUP BY property)
SELECT r.property, s.zip, r.rent_hi, CAST(coalesce(f.hi, 0) AS BIGINT) AS fees_hi,
       CASE WHEN r.rent_hi + coalesce(f.hi, 0) <> 0
            THEN coalesce(f.hi, 0) / (r.rent_hi + coalesce(f.hi, 0)) END AS fee_share
FROM rent r JOIN scope s ON s.id = r.property LEFT JOIN fees f USING (property)
