-- uses: stacks, strict_profiles
SELECT technology, count(*) FILTER (lenient AND strict) AS n_both, count(*) FILTER (strict IS NULL) AS n_dropped,
       count(*) FILTER (lenient IS NULL) AS n_added, min(site) FILTER (strict IS NULL) AS example_dropped
FROM (SELECT site, unnest(names) AS technology, true AS lenient FROM stacks)
FULL JOIN (
    SELECT site, unnest(strict_profiles.names) AS technology, true AS strict FROM stacks
    JOIN strict_profiles USING (response_id)
) USING (site, technology)
GROUP BY technology
