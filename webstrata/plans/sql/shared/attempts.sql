-- Every attempt once.
SELECT DISTINCT ON (response_id) *, lower(domain) AS site, coalesce(status BETWEEN 200 AND 299, false) AS ok
FROM responses
