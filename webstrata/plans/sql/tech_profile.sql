-- uses: page_rows, page_profiles
SELECT response_id, domain, technologies, len(names)::INT AS n_technologies FROM page_rows
JOIN page_profiles USING (response_id)
