-- uses: catalog_hits
SELECT id AS response_id, sig_id, technology, vector FROM catalog_hits WHERE kind = 'page'
