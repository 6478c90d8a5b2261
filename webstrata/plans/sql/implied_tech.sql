-- uses: page_profiles, implied_depths
WITH found AS (SELECT response_id, unnest(names) AS technology, 0 AS depth FROM page_profiles)
SELECT response_id, technology, min(depth) AS depth
FROM (FROM found UNION ALL SELECT response_id, implies, implied_depths.depth FROM found
    JOIN implied_depths USING (technology))
GROUP BY ALL
