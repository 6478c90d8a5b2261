-- uses: latest_pages, doc_values
WITH marks(technology, vector, field, mark) AS (
    VALUES ('Apache', 'header', 'server', 'apache/'), ('Nginx', 'header', 'server', 'nginx/'),
           ('LiteSpeed', 'header', 'server', 'litespeed/'), ('PHP', 'header', 'x-powered-by', 'php/'),
           ('WordPress', 'generator', '', 'wordpress ')
), counted AS (
    SELECT technology, regexp_extract(value, mark || '(\d+(\.\d+){0,2})', 1) AS version, count(*) AS n_sites
    FROM latest_pages JOIN doc_values ON kind = 'page' AND id = response_id JOIN marks USING (vector, field)
    GROUP BY ALL
)
SELECT *, n_sites / sum(n_sites) OVER (PARTITION BY technology) AS share,
       (rank() OVER (PARTITION BY technology ORDER BY string_split(version || '.0.0',
           '.')[:3]::HUGEINT[] DESC) - 1)::INT AS n_newer
FROM counted WHERE version <> ''
