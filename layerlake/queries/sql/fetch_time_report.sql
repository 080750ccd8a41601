SELECT snapshot_date, count(*) AS requests, count(DISTINCT [feed_id, page]) AS pages, count(*) - pages AS retries,
       count(*) FILTER (status IS DISTINCT FROM 200) AS errors,
       sum(elapsed_ms)::BIGINT AS total_ms, avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms,
       min(fetched_at) AS first_request, max(fetched_at) AS last_request
FROM requests
GROUP BY snapshot_date
