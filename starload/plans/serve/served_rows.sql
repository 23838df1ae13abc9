-- The rows of all four served datasets.
SELECT 'generator-nuclear-outages' AS dataset, * FROM @generator_outages
UNION ALL BY NAME SELECT 'facility-nuclear-outages' AS dataset, * FROM @facility_outages
UNION ALL BY NAME SELECT 'us-nuclear-outages' AS dataset, * FROM @national_outages
UNION ALL BY NAME SELECT 'dim_facilities' AS dataset, * FROM dim_facilities
