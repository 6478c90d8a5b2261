-- uses: attempts
WITH failures AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY site ORDER BY fetched_at) + INTERVAL 30 MINUTE
           AS after_pause
    FROM attempts WHERE site IS NOT NULL AND NOT ok
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY site ORDER BY fetched_at) AS burst FROM failures
)
SELECT site, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS n_failures, count(*) FILTER (status IN (403, 429)) AS n_refused
FROM numbered GROUP BY site, burst HAVING n_failures >= 3
