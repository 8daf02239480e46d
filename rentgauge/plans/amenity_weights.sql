-- Rarity weight ln(N // df) of each amenity over in-scope rows.
WITH r AS (
  SELECT m.property, m.amenity FROM property_amenity_map m
  WHERE m.amenity IS NOT NULL
    AND m.property IN (SELECT id FROM property WHERE zip IN (75252, 75080, 75082, 75074, 75093))),
d AS (SELECT amenity, count(DISTINCT property) AS df FROM r GROUP BY amenity),
n AS (SELECT count(*) AS n_rows FROM r)
SELECT d.amenity, a.name, d.df, n.n_rows, ln(n.n_rows // d.df) AS idf
FROM d CROSS JOIN n LEFT JOIN amenity a ON a.id = d.amenity
