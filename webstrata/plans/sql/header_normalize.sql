-- uses: page_rows, doc_headers
SELECT response_id, name, value FROM page_rows JOIN doc_headers ON kind = 'page' AND id = response_id
