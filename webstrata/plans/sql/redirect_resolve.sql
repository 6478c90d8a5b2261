WITH RECURSIVE next_hops AS (
    SELECT lower(from_host) AS host, first(lower(to_host) ORDER BY seen_at DESC, lower(to_host)) AS next_host
    FROM redirects WHERE lower(from_host) <> lower(to_host) GROUP BY 1
), walks(site, host, n) AS (
    SELECT DISTINCT lower(root_domain), lower(root_domain), 0 FROM domains WHERE root_domain IS NOT NULL
    UNION ALL
    SELECT site, next_host, n + 1 FROM walks JOIN next_hops USING (host) WHERE n <= 32
)
SELECT site, max(n) <= 32 AS resolved, if(resolved, arg_max(host, n), NULL) AS final_host,
       if(resolved, max(n), NULL) AS hops
FROM walks GROUP BY site
