-- uses: catalog_match, unique_pages
WITH matched AS (
    SELECT sig_id, site, fetched_at, count(*) OVER (PARTITION BY response_id, technology) AS n_rules
    FROM catalog_match JOIN unique_pages USING (response_id)
)
SELECT sig_id, technology, count(site) AS n_pages, count(DISTINCT site) AS n_sites,
       count(*) FILTER (n_rules = 1) AS n_sole, max(fetched_at) AS last_match_at
FROM signatures LEFT JOIN matched USING (sig_id) GROUP BY ALL
