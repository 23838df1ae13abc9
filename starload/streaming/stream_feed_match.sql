WITH records AS (SELECT * FROM @feed_records WHERE period IS NOT NULL AND facility_id IS NOT NULL)
SELECT unit.seq AS unit_seq, plant.seq AS plant_seq, unit.period, unit.facility_id, unit.generator,
       unit.outage AS unit_outage, plant.outage AS plant_outage
FROM (SELECT * FROM records WHERE feed = 'generator_feed') unit
LEFT JOIN (SELECT * FROM records WHERE feed = 'facility_feed') plant
  ON unit.period = plant.period AND unit.facility_id = plant.facility_id
 AND plant.received_at BETWEEN unit.received_at - INTERVAL 24 HOURS
                           AND unit.received_at + INTERVAL 24 HOURS
