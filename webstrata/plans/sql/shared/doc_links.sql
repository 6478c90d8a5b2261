-- uses: docs, attributes
SELECT kind, id, site, tag, lower(value) AS url,
       (row_number() OVER (PARTITION BY kind, id ORDER BY tag, number) - 1)::INT AS pos,
       starts_with(url, '/') OR starts_with(url, './') OR contains(url, site) AS internal,
       regexp_extract(trim(url, ' '), '^(?:https?:)?//(?:[^/?#]*@)?([^/?#:]*)', 1) AS host
FROM attributes JOIN docs USING (kind, id)
WHERE (tag, name) IN (('a', 'href'), ('form', 'action')) AND value <> ''
