-- uses: catalog_stacks, implied_depths
WITH found AS (SELECT site, unnest(names) AS technology, 0 AS depth FROM catalog_stacks), reached AS (
    SELECT site, technology, min(depth) AS depth
    FROM (FROM found UNION ALL SELECT site, implies, implied_depths.depth FROM found
        JOIN implied_depths USING (technology))
    GROUP BY ALL
)
SELECT technology, count(*) FILTER (depth = 0) AS n_direct, count(*) FILTER (depth > 0) AS n_implied,
       max(depth) AS max_depth
FROM reached GROUP BY technology
