-- Sum of tf * ln(N // df) per in-scope listing.
WITH r AS (
  SELECT m.property, m.amenity FROM property_amenity_map m
  WHERE m.amenity IS NOT NULL
    AND m.property IN (SELECT id FROM property WHERE zip IN (75252, 75080, 75082, 75074, 75093))),
tf AS (SELECT property, amenity, count(*) AS tf FROM r GROUP BY property, amenity),
d AS (SELECT amenity, count(DISTINCT property) AS df FROM r GROUP BY amenity),
n AS (SELECT count(*) AS n_rows FROM r)
SELECT tf.property, sum(tf.tf * ln(n.n_rows // d.df)) AS score
FROM tf JOIN d USING (amenity) CROSS JOIN n
GROUP BY tf.property
