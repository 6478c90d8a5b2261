-- The path of each relative or same-site link of a page; null for other links.
-- uses: doc_links
SELECT id, regexp_extract(trim(url, ' '), '^[^?#]*') AS bare,
       CASE WHEN regexp_matches(bare, '^(https?:)?//')
            THEN if(host = site OR ends_with(host, '.' || site), regexp_replace(bare, '^(https?:)?//[^/]*', ''), NULL)
            WHEN NOT regexp_matches(bare, '^[a-z][a-z0-9+.-]*:') THEN bare END AS path
FROM doc_links WHERE kind = 'page'
