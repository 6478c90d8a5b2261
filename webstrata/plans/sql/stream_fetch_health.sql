-- uses: attempts
SELECT to_timestamp((floor(epoch(fetched_at) / 10800) - back) * 10800) AS window_start,
       count(*) AS n_attempts, count(*) FILTER (ok) AS n_ok, count(*) FILTER (status IN (403, 429)) AS n_refused,
       count(*) FILTER (error = 'timeout') AS n_timeouts, avg(elapsed_ms) AS mean_ms,
       n_attempts >= 10 AND 2 * n_ok < n_attempts AS alarm
FROM attempts, unnest([0, 1]) AS slides(back) GROUP BY 1
