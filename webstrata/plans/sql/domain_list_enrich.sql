-- uses: attempts, latest_pages, catalog_detect, domain_list_clean
WITH sorted_in AS (
    SELECT site, if(category IN ('cms', 'server', 'cdn', 'language', 'framework', 'analytics'), category, '') AS kind,
           count(*) AS n, string_agg(technology, ',' ORDER BY technology) AS names
    FROM catalog_detect LEFT JOIN tech_categories USING (technology) GROUP BY ALL
), profiles AS (
    SELECT site, fetched_at, coalesce(sum(n), 0)::INT AS n_technologies,
           max(if(kind = 'cms', names, '')) AS cms, max(if(kind = 'server', names, '')) AS server,
           max(if(kind = 'cdn', names, '')) AS cdn, max(if(kind = 'language', names, '')) AS language,
           max(if(kind = 'framework', names, '')) AS framework, max(if(kind = 'analytics', names, '')) AS analytics,
           max(if(kind = '', names, '')) AS other_technologies
    FROM latest_pages LEFT JOIN sorted_in USING (site) GROUP BY ALL
)
SELECT root_domain, list_name, host AS site,
       CASE WHEN verdict <> 'ok' THEN 'invalid'
            WHEN fetched_at IS NOT NULL THEN 'profiled'
            WHEN host IN (SELECT site FROM attempts) THEN 'unreached'
            ELSE 'not_crawled' END AS state,
       profiles.* EXCLUDE (site)
FROM domains JOIN domain_list_clean ON host = lower(trim(coalesce(root_domain, ''), ' '))
LEFT JOIN profiles ON profiles.site = if(verdict = 'ok', host, NULL)
