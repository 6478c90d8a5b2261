-- uses: unique_pages, sources
WITH marked AS (
    SELECT *, crawl_date = min(crawl_date) OVER () AS in_first, crawl_date = max(crawl_date) OVER () AS in_last
    FROM unique_pages
), hosts AS (
    SELECT host, min(crawl_date) AS first_crawl,
           count(DISTINCT site) FILTER (in_first) AS n_first, count(DISTINCT site) FILTER (in_last) AS n_last,
           n_first / (SELECT count(DISTINCT site) FROM marked WHERE in_first) AS share_first,
           n_last / (SELECT count(DISTINCT site) FROM marked WHERE in_last) AS share_last
    FROM marked JOIN sources USING (response_id)
    WHERE host <> '' AND host <> site AND NOT ends_with(host, '.' || site) GROUP BY host
)
FROM hosts WHERE n_last >= 3 AND share_last > share_first
