-- uses: unique_pages, page_profiles
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, technology, count(*) AS n_pages,
       count(DISTINCT site) AS n_sites
FROM (SELECT fetched_at, site, unnest(names) AS technology FROM unique_pages JOIN page_profiles USING (response_id))
GROUP BY ALL
