-- uses: snapshots
WITH cohorts AS (
    SELECT site, technology, min(crawl_date) AS cohort FROM (SELECT *, unnest(names) AS technology FROM snapshots)
    GROUP BY ALL
)
SELECT technology, cohort, crawl_date, count(*) AS n_observed,
       count(*) FILTER (list_contains(names, technology)) AS n_retained, n_retained / n_observed AS retention
FROM cohorts JOIN snapshots USING (site) WHERE crawl_date >= cohort GROUP BY technology, cohort, crawl_date
