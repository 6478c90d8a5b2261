-- The latest page of each site in each crawl.
-- uses: unique_pages
SELECT * FROM unique_pages
QUALIFY row_number() OVER (PARTITION BY site, crawl_date ORDER BY fetched_at DESC, response_id DESC) = 1
