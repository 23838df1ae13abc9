WITH runs AS (
    SELECT run_id, coalesce(refresh_runs.dataset, 'facility-nuclear-outages') AS dataset,
           requested_at, greatest(requested_at, max(fetched_at)) AS finished_at
    FROM refresh_runs JOIN api_pages USING (run_id)
    GROUP BY run_id, refresh_runs.dataset, requested_at
)
SELECT *,
       (SELECT count(*) - 1 FROM runs other
        WHERE other.dataset = own.dataset
          AND other.requested_at <= own.finished_at
          AND other.finished_at >= own.requested_at) AS concurrent_runs,
       (SELECT max(other.run_id) FROM runs other
        WHERE other.dataset = own.dataset
          AND other.run_id > own.run_id
          AND other.finished_at < own.finished_at) AS overtaken_by
FROM runs own
