-- When each site first loaded each script source that no rule knows.
-- uses: sources, unique_pages
SELECT src, site, min(fetched_at) AS used_at
FROM sources JOIN unique_pages USING (response_id)
WHERE src <> '' AND NOT EXISTS (FROM signatures
    WHERE vector = 'script' AND needle <> '' AND contains(url, lower(needle)))
GROUP BY ALL
