-- The dimension once the plants of `fresh` are upserted.
SELECT DISTINCT facility_id, plant_name FROM fresh
UNION ALL
SELECT * FROM dim_facilities ANTI JOIN fresh USING (facility_id)
