-- The rows of all three landed facts, each with the feed that replaces it.
SELECT 'facility_feed' AS feed, * FROM fact_facility_outages
UNION ALL BY NAME SELECT 'generator_feed' AS feed, * FROM fact_generator_outages
UNION ALL BY NAME SELECT 'national_feed' AS feed, * FROM fact_us_outages
