-- uses: attributes
SELECT id AS response_id, trim(lower(value), ' ') AS url, regexp_extract(url, '^[^?#]*') AS src,
       regexp_extract(url, '^(?:https?:)?//(?:[^/?#]*@)?([^/?#:]*)', 1) AS host
FROM attributes WHERE kind = 'page' AND tag = 'script' AND name = 'src'
