-- uses: stacks
WITH placed AS (
    SELECT names, coalesce(suffix, '') AS suffix, kind
    FROM stacks LEFT JOIN suffixes ON suffix <> '' AND ends_with(site, '.' || suffix)
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY length(suffixes.suffix) DESC) = 1
), used AS (
    SELECT *, unnest(names) AS technology
    FROM (SELECT *, count(*) OVER (PARTITION BY suffix) AS suffix_sites FROM placed)
)
SELECT suffix, technology, kind, count(*) AS n_sites, suffix_sites, count(*) / suffix_sites AS share,
       share / (sum(count(*)) OVER (PARTITION BY technology) / (SELECT count(*) FROM stacks)) AS lift
FROM used GROUP BY suffix, technology, kind, suffix_sites
