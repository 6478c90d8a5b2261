-- Ordered pairs of catalog technologies that share a site.
-- uses: catalog_stacks
WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS n FROM (SELECT site, unnest(names) AS name FROM catalog_stacks)
)
SELECT one.name AS a, other.name AS b, one.n AS n_a, other.n AS n_b, count(*) AS n_both,
       count(*) * (SELECT count(*) FROM catalog_stacks) / (one.n * other.n) AS lift
FROM used AS one JOIN used AS other ON one.site = other.site AND one.name <> other.name
GROUP BY 1, 2, 3, 4
