-- Everything that can be detected on: pages, their renders and archived pages.
-- uses: unique_pages, good_renders
SELECT 'page' AS kind, response_id AS id, site, headers, coalesce(body, '') AS body FROM unique_pages
UNION ALL
SELECT 'render', render_id, site, headers, dom FROM good_renders JOIN unique_pages USING (response_id)
UNION ALL
SELECT 'archive', page_id, regexp_extract(lower(url), '^https?://(?:[^/?#]*@)?([^/?#:]*)', 1) AS site, NULL,
       coalesce(html, '')
FROM pages WHERE site <> ''
