-- uses: page_rows, strict_profiles
SELECT response_id, domain, array_to_string(names, ',') AS technologies, len(names)::INT AS n_technologies
FROM page_rows JOIN strict_profiles USING (response_id)
