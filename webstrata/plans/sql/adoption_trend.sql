-- uses: snapshots
WITH grid AS (
    SELECT crawl_date, technology, list_contains(names, technology) AS used,
           count_if(used) OVER (PARTITION BY site, technology ORDER BY crawl_date) AS n_so_far
    FROM snapshots, (SELECT DISTINCT unnest(names) AS technology FROM snapshots)
)
SELECT crawl_date, technology, count(*) FILTER (used) AS n_sites, n_sites / count(*) AS share,
       lag(share) OVER (PARTITION BY technology ORDER BY crawl_date) AS previous_share,
       count(*) FILTER (used AND n_so_far = 1) AS n_first_time
FROM grid GROUP BY crawl_date, technology
