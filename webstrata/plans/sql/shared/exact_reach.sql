-- The distinct sites of each technology in a crawl and up to it.
-- uses: unique_pages, page_profiles
WITH used AS (SELECT DISTINCT crawl_date, site, unnest(names) AS technology FROM unique_pages
    JOIN page_profiles USING (response_id))
SELECT crawl_date, technology, count(*) AS sites_in_crawl,
       (SELECT count(DISTINCT site) FROM used AS seen
           WHERE seen.technology = used.technology AND seen.crawl_date <= used.crawl_date)
           AS sites_to_date
FROM used GROUP BY crawl_date, technology
