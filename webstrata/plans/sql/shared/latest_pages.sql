-- uses: unique_pages
SELECT * FROM unique_pages QUALIFY row_number() OVER (PARTITION BY site ORDER BY fetched_at DESC, response_id DESC) = 1
