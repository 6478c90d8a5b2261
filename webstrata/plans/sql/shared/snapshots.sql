-- uses: crawl_pages, page_profiles
SELECT site, crawl_date, names FROM crawl_pages JOIN page_profiles USING (response_id)
