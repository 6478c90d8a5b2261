-- uses: attempts
SELECT crawl_date,
       (SELECT count(*) FROM responses WHERE responses.crawl_date = attempts.crawl_date) AS n_rows_in,
       count(*) AS n_rows_out,
       count(*) FILTER (stored_at > fetched_at + INTERVAL 24 HOUR) AS n_late,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       max(stored_at) AS last_stored_at
FROM attempts GROUP BY crawl_date
