-- uses: stacks, unique_pages
SELECT site, response_id, fetched_at, technologies, first_seen_at, n_pages
FROM stacks JOIN (SELECT site, min(fetched_at) AS first_seen_at, count(*) AS n_pages FROM unique_pages
    GROUP BY site) USING (site)
