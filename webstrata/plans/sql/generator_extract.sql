-- uses: page_rows, doc_generators
SELECT response_id, domain, coalesce(generator, '') AS generator
FROM page_rows LEFT JOIN doc_generators ON kind = 'page' AND id = response_id
