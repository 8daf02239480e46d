-- In-scope listings with their ZIP and whether each is priced.
SELECT id AS property, zip,
       price_range IS NOT NULL AND NOT starts_with(price_range, '0-0') AS priced
FROM property WHERE zip IN (75252, 75080, 75082, 75074, 75093)
