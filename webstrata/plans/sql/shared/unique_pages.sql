-- uses: page_rows
SELECT DISTINCT ON (response_id) * FROM page_rows
