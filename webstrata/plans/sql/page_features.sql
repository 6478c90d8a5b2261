-- uses: page_rows, tokens, attributes, doc_links, doc_generators
SELECT response_id,
       (SELECT count(*) FROM attributes WHERE (kind, id, tag, name) = ('page', response_id, 'div', 'id'))::INT
           AS n_div_ids,
       (SELECT count(*) FROM doc_links WHERE (kind, id) = ('page', response_id))::INT AS n_links,
       (SELECT count(*) FROM tokens WHERE kind = 'page' AND id = response_id AND tag = 'script')::INT AS n_scripts,
       (SELECT count(*) FROM attributes
           WHERE (kind, id, tag, name) = ('page', response_id, 'script', 'src') AND value <> '')::INT
           AS n_script_sources,
       coalesce(generator, '') AS generator
FROM page_rows LEFT JOIN doc_generators ON kind = 'page' AND id = response_id
