-- uses: stacks, redirect_resolve
WITH members AS (
    SELECT names, row_number() OVER (
        PARTITION BY final_host, if(resolved, NULL, site) ORDER BY fetched_at DESC, response_id DESC
    ) = 1 AS leads
    FROM stacks JOIN redirect_resolve USING (site)
)
SELECT technology, count(*) AS n_sites, count(*) FILTER (leads) AS n_groups,
       n_groups / (SELECT count(*) FROM members WHERE leads) AS adjusted_share
FROM (SELECT leads, unnest(names) AS technology FROM members) GROUP BY technology
