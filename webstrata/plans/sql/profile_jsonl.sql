-- uses: page_rows, page_profiles
SELECT response_id, to_json({domain: domain, technologies: names})::VARCHAR AS line
FROM page_rows JOIN page_profiles USING (response_id)
