-- uses: audited, doc_values
WITH words AS (
    SELECT DISTINCT site, known, unnest(regexp_extract_all(value, '[a-z0-9_]+')) AS token
    FROM audited JOIN doc_values ON kind = 'page' AND id = response_id WHERE vector = 'script' AND part <> 'name'
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS n_token FROM words WHERE length(token) BETWEEN 4 AND 60
), paired AS (
    SELECT technology, token, count(*) AS n_both, n_token FROM (SELECT *, unnest(known) AS technology FROM counted)
    GROUP BY ALL
)
SELECT technology, token, (row_number() OVER (PARTITION BY technology ORDER BY n_both DESC, n_token, token))::INT
       AS place,
       n_both, n_token, n_both / (SELECT count(*) FROM audited WHERE list_contains(known, technology)) AS recall
FROM paired WHERE n_both >= 3 AND 10 * n_both >= 9 * n_token QUALIFY place <= 5
