-- S/min(S) + R/min(R) over mean enrolment and mean rating of linked schools.
WITH m AS (
  SELECT ps.property, avg(s.no_of_students) AS s, avg(s.rating) AS r
  FROM property_school ps JOIN school s ON s.id = ps.school
  WHERE ps.property IN (SELECT id FROM property WHERE zip IN (75252, 75080, 75082, 75074, 75093))
  GROUP BY ps.property)
SELECT property, s / (SELECT min(s) FROM m) + r / (SELECT min(r) FROM m) AS score FROM m
