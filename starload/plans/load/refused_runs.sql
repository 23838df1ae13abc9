-- The runs of `kept` that hold a record which the gold tables cannot take.
SELECT run_id FROM kept GROUP BY run_id, dataset
HAVING count(fault) > 0 OR dataset = 'us-nuclear-outages' AND count(DISTINCT period) < count(*)
