-- uses: latest_pages, page_profiles
SELECT site, response_id, fetched_at, names, technologies FROM latest_pages JOIN page_profiles USING (response_id)
