-- uses: page_profiles
SELECT coalesce(crawl_date::VARCHAR, 'all') AS crawl, count(names) AS n_profiles,
       count(*) FILTER (len(names) = 0) AS n_empty,
       coalesce(sum(len(names)), 0)::BIGINT AS total,
       coalesce(list_unique(flatten(list(names))), 0)::BIGINT AS n_distinct,
       max(len(names))::INT AS max_technologies, avg(len(names)) AS mean_technologies
FROM responses LEFT JOIN page_profiles USING (response_id) GROUP BY ROLLUP (crawl_date)
