SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*) AS requests,
       count(*) FILTER (status IS DISTINCT FROM 200) AS errors,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status IS NULL) AS timeouts,
       avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms
FROM requests
GROUP BY 1
