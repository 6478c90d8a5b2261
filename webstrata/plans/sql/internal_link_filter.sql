-- uses: page_rows, doc_links
SELECT response_id, domain, pos, url FROM page_rows JOIN doc_links ON kind = 'page' AND id = response_id WHERE internal
