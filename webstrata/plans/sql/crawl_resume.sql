-- uses: attempts, page_profiles
WITH work AS (
    SELECT DISTINCT root_domain AS domain, stopped
    FROM domains, (SELECT max(crawl_date) AS stopped FROM responses)
    WHERE root_domain IS NOT NULL AND stopped IS NOT NULL AND coalesce(epoch_us(added_at) < epoch_us(stopped), true)
)
SELECT domain, if(crawl_date = stopped, 'stored', 'resumed') AS origin, status, technologies
FROM work LEFT JOIN attempts USING (domain) LEFT JOIN page_profiles USING (response_id)
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY crawl_date = stopped DESC, fetched_at DESC,
    response_id DESC) = 1
