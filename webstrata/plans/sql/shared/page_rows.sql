-- Successful attempts, copies included.
SELECT *, lower(domain) AS site FROM responses WHERE status BETWEEN 200 AND 299 AND domain IS NOT NULL
