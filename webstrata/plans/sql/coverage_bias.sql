-- uses: attempts, built_in_rules
WITH answers AS (
    SELECT *, NOT bool_or(ok) OVER visit AS unprofiled, bool_or(status IN (403, 429)) OVER visit AS refused
    FROM attempts WHERE site IS NOT NULL AND status IS NOT NULL
    WINDOW visit AS (PARTITION BY crawl_date, site)
)
SELECT crawl_date, technology, count(DISTINCT site) AS n_sites,
       count(DISTINCT site) FILTER (unprofiled) AS n_unprofiled,
       count(DISTINCT site) FILTER (unprofiled AND refused) AS n_refused,
       n_unprofiled / n_sites AS unprofiled_share
FROM answers, built_in_rules
WHERE vector = 'header' AND contains(lower([header.value FOR header IN headers IF lower(header.name) = field][-1]),
    needle)
GROUP BY crawl_date, technology
