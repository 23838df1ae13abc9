-- The unit records that have a whole key.
SELECT * FROM @feed_records
WHERE feed = 'generator_feed'
  AND period IS NOT NULL AND facility_id IS NOT NULL AND generator IS NOT NULL
