SELECT * FROM (
    VALUES ('facility_feed', 'fact_facility_outages'),
           ('generator_feed', 'fact_generator_outages'),
           ('national_feed', 'fact_us_outages')
) facts (feed, table_name)
