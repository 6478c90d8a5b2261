-- uses: snapshots
WITH used AS (SELECT site, crawl_date, unnest(names) AS technology FROM snapshots), ended AS (
    SELECT *, (
        SELECT min(later.crawl_date) FROM snapshots AS later
        WHERE later.site = used.site AND later.crawl_date > used.crawl_date
            AND NOT list_contains(later.names, technology)
    ) AS valid_to
    FROM used
)
SELECT site, technology, min(crawl_date) AS valid_from, valid_to, count(*)::INT AS n_snapshots FROM ended GROUP BY ALL
