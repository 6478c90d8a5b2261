-- uses: snapshots
WITH steps AS (
    SELECT crawl_date, lag(crawl_date) OVER (ORDER BY crawl_date) AS previous_crawl FROM responses GROUP BY crawl_date
), sites AS (
    SELECT steps.crawl_date, previous_crawl,
           any_value(names) FILTER (snapshots.crawl_date = steps.crawl_date) AS later,
           any_value(names) FILTER (snapshots.crawl_date = previous_crawl) AS earlier
    FROM steps LEFT JOIN snapshots ON snapshots.crawl_date IN (steps.crawl_date, previous_crawl)
    WHERE previous_crawl IS NOT NULL GROUP BY steps.crawl_date, previous_crawl, site
)
SELECT crawl_date, previous_crawl,
       coalesce(sum(len(later)), 0)::BIGINT AS total,
       coalesce(sum(len(earlier)), 0)::BIGINT AS previous_total,
       coalesce(sum(len(later)) FILTER (earlier IS NULL), 0)::BIGINT AS from_new_sites,
       coalesce(sum(len(earlier)) FILTER (later IS NULL), 0)::BIGINT AS from_lost_sites,
       coalesce(sum(len([name FOR name IN later IF NOT list_contains(earlier, name)])), 0)::BIGINT AS added,
       coalesce(sum(len([name FOR name IN earlier IF NOT list_contains(later, name)])), 0)::BIGINT AS removed
FROM sites GROUP BY crawl_date, previous_crawl
