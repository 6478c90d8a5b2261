-- uses: page_rows
SELECT response_id, crawl_date, domain, status FROM page_rows
