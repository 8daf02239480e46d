-- Rows per (listing, amenity) over in-scope listings, null amenities left out.
SELECT m.property, m.amenity, count(*) AS tf
FROM property_amenity_map m
WHERE m.amenity IS NOT NULL
  AND m.property IN (SELECT id FROM property WHERE zip IN (75252, 75080, 75082, 75074, 75093))
GROUP BY m.property, m.amenity
