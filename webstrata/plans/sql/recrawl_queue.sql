-- uses: domain_list_clean, attempts
WITH marked AS (
    SELECT *, NOT bool_or(ok) OVER (PARTITION BY site ORDER BY fetched_at DESC, response_id DESC) AS after_last_success
    FROM attempts
), sites AS (
    SELECT host AS site, count(*) FILTER (after_last_success) AS n_failures,
           max(fetched_at) AS last_attempt_at, max(fetched_at) FILTER (ok) AS last_success_at
    FROM domain_list_clean LEFT JOIN marked ON site = host WHERE verdict = 'ok' GROUP BY host
)
SELECT site,
       CASE WHEN last_attempt_at IS NULL THEN 'new' WHEN n_failures > 0 THEN 'failing' ELSE 'stale' END AS reason,
       n_failures, last_attempt_at, last_success_at
FROM sites WHERE reason <> 'stale' OR last_success_at + INTERVAL 336 HOUR < (SELECT max(fetched_at) FROM responses)
