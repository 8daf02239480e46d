-- Mean enrolment and rating of the schools linked to each in-scope listing.
SELECT ps.property, count(*) AS links, avg(s.no_of_students) AS avg_students, avg(s.rating) AS avg_rating
FROM property_school ps JOIN school s ON s.id = ps.school
WHERE ps.property IN (SELECT id FROM property WHERE zip IN (75252, 75080, 75082, 75074, 75093))
GROUP BY ps.property
