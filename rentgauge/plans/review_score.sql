-- Mean sentence sentiment plus mean rating over sentences, per in-scope listing.
WITH r AS (
  SELECT review_id, property, rating,
         list_filter(
           list_transform(regexp_extract_all(coalesce(content, ''), '[^.!?]+[.!?]*'),
                          lambda x: regexp_replace(x, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')),
           lambda x: regexp_matches(x, '[\p{L}\p{N}]')) AS sl
  FROM review
  WHERE property IN (SELECT id FROM property WHERE zip IN (75252, 75080, 75082, 75074, 75093))),
e AS (SELECT review_id, property, rating, unnest(sl) AS sentence,
             unnest(range(len(sl))) AS position FROM r),
tok AS (SELECT review_id, position, unnest(regexp_extract_all(lower(sentence), '\p{L}+')) AS word FROM e),
pol AS (SELECT review_id, position, sum(polarity) AS p FROM tok JOIN lexicon USING (word)
        GROUP BY review_id, position),
lab AS (SELECT e.property, e.rating, 2 + greatest(-2, least(2, coalesce(pol.p, 0))) AS sentiment
        FROM e LEFT JOIN pol USING (review_id, position))
SELECT property, avg(sentiment) + avg(rating) AS score FROM lab GROUP BY property
