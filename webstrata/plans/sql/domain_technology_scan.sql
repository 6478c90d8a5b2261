-- uses: attempts, page_profiles
WITH answers AS (
    SELECT domain, arg_max(response_id, (fetched_at, response_id)) AS response_id FROM attempts GROUP BY domain
)
SELECT domain, to_json({domain: domain, technologies: names})::VARCHAR AS line,
       len(names)::INT AS n_technologies, (sum(len(names)) OVER ())::BIGINT AS total
FROM domains JOIN answers ON domain = root_domain JOIN page_profiles USING (response_id)
