-- uses: crawl_pages, page_profiles
WITH shots AS (
    SELECT site, crawl_date, response_id, names FROM crawl_pages JOIN page_profiles USING (response_id)
), either AS (
    SELECT site, unnest(list_distinct(a.names || b.names)) AS technology, a.names AS old_names, b.names AS new_names,
           a.crawl_date AS from_crawl, b.crawl_date AS to_crawl,
           a.response_id AS from_response_id, b.response_id AS to_response_id
    FROM shots AS a JOIN shots AS b USING (site)
    WHERE a.crawl_date = (SELECT min(crawl_date) FROM responses)
      AND b.crawl_date = (SELECT max(crawl_date) FROM responses)
)
SELECT site, technology, if(list_contains(new_names, technology), 'added', 'removed') AS change,
       from_crawl, to_crawl, from_response_id, to_response_id
FROM either WHERE list_contains(old_names, technology) <> list_contains(new_names, technology)
