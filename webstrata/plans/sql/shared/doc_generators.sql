-- uses: attributes
SELECT kind, id, lower(arg_min(content.value, number)) AS generator
FROM attributes AS label JOIN attributes AS content USING (kind, id, number, tag)
WHERE tag = 'meta' AND label.name = 'name' AND regexp_full_match(lower(label.value), '\s*generator\s*')
    AND content.name = 'content'
GROUP BY ALL
