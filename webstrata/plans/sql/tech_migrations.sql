-- uses: crawl_pages, catalog_profiles
WITH steps AS (
    SELECT site, names AS later, lag(names) OVER (PARTITION BY site ORDER BY crawl_date) AS earlier
    FROM crawl_pages JOIN catalog_profiles ON kind = 'page' AND id = response_id
), moves AS (
    SELECT from_technology, to_technology, gone.category, count(*) AS n_moves, count(DISTINCT site) AS n_sites
    FROM (SELECT *, unnest(later) AS to_technology FROM (SELECT *, unnest(earlier) AS from_technology FROM steps))
    JOIN tech_categories AS gone ON gone.technology = from_technology
    JOIN tech_categories AS came ON came.technology = to_technology AND came.category = gone.category
    WHERE NOT list_contains(later, from_technology) AND NOT list_contains(earlier, to_technology) GROUP BY ALL
)
SELECT moves.*, coalesce(back.n_moves, 0) AS n_reverse
FROM moves LEFT JOIN moves AS back ON back.from_technology = moves.to_technology
    AND back.to_technology = moves.from_technology
