-- uses: attempts
SELECT crawl_date, if(ok, 'ok', coalesce('http_' || status, error, 'unknown')) AS outcome,
       count(*) AS n_attempts, count(DISTINCT site) AS n_sites,
       count(*) / sum(count(*)) OVER (PARTITION BY crawl_date) AS share,
       coalesce(sum(elapsed_ms), 0)::BIGINT AS total_ms
FROM attempts GROUP BY 1, 2
