-- uses: attempts
WITH marked AS (
    SELECT *, NOT bool_or(ok) FILTER (NOT via_proxy) OVER (PARTITION BY crawl_date, site) AS failed
    FROM attempts WHERE site IS NOT NULL AND via_proxy IS NOT NULL
)
SELECT crawl_date,
       count(DISTINCT site) FILTER (failed) AS n_direct_failed,
       count(DISTINCT site) FILTER (failed AND via_proxy) AS n_proxied,
       count(DISTINCT site) FILTER (failed AND via_proxy AND ok) AS n_recovered,
       avg(elapsed_ms) FILTER (ok AND NOT via_proxy) AS direct_mean_ms,
       avg(elapsed_ms) FILTER (ok AND via_proxy) AS proxy_mean_ms
FROM marked GROUP BY crawl_date
