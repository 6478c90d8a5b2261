-- Every value that a rule can look at. "part" tells a script's attribute names, attribute values and text apart.
-- uses: tokens, attributes, doc_headers, doc_links, doc_generators
SELECT kind, id, 'header' AS vector, name AS field, 'value' AS part, value FROM doc_headers
UNION ALL SELECT kind, id, 'link', '', 'value', url FROM doc_links WHERE internal
UNION ALL SELECT kind, id, 'div', '', 'value', lower(value) FROM attributes WHERE tag = 'div' AND name = 'id'
UNION ALL SELECT kind, id, 'script', '', 'name', name FROM attributes WHERE tag = 'script'
UNION ALL SELECT kind, id, 'script', '', 'value', lower(value) FROM attributes WHERE tag = 'script'
UNION ALL SELECT kind, id, 'script', '', 'text', lower(inline_text) FROM tokens WHERE tag = 'script'
UNION ALL SELECT kind, id, 'generator', '', 'value', generator FROM doc_generators
