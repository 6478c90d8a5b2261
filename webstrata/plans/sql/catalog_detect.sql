-- uses: latest_pages, tech_confidence, implied_depths
WITH found AS (SELECT site, technology, true AS detected, score FROM latest_pages
    JOIN tech_confidence USING (response_id))
SELECT site, technology, bool_or(detected) AS detected, max(score) AS score
FROM (FROM found UNION ALL SELECT site, implies, false, score FROM found JOIN implied_depths USING (technology))
GROUP BY ALL
