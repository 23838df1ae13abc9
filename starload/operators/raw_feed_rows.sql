-- The rows of all three feeds, copies included.
SELECT 'facility_feed' AS feed, 'facility-nuclear-outages' AS dataset, * FROM facility_feed
UNION ALL BY NAME
SELECT 'generator_feed' AS feed, 'generator-nuclear-outages' AS dataset, * FROM generator_feed
UNION ALL BY NAME
SELECT 'national_feed' AS feed, 'us-nuclear-outages' AS dataset, * FROM national_feed
