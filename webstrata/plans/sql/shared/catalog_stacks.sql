-- uses: latest_pages, catalog_profiles
SELECT site, names FROM latest_pages JOIN catalog_profiles ON kind = 'page' AND id = response_id
