-- uses: stacks
WITH RECURSIVE subsets(names, chosen) AS (
    SELECT names, []::VARCHAR[] FROM stacks
    UNION ALL
    SELECT names, list_append(chosen, name) FROM subsets, unnest(names) AS more(name)
    WHERE name > coalesce(chosen[-1], '')
)
SELECT array_to_string(chosen, ',') AS technologies, len(chosen)::INT AS set_size, count(*) AS n_sites,
       count(*) FILTER (names = chosen) AS n_exact, count(*) / (SELECT count(*) FROM stacks) AS support
FROM subsets WHERE len(chosen) >= 2 GROUP BY chosen
HAVING n_sites >= 2 AND 100 * n_sites >= (SELECT count(*) FROM stacks)
