-- uses: unique_pages, page_profiles
SELECT crawl_date, to_json({domain: domain, technologies: names})::VARCHAR AS line
FROM unique_pages JOIN page_profiles USING (response_id)
