-- uses: unknown_uses
SELECT src, count(*) AS n_sites, (row_number() OVER (ORDER BY count(*) DESC, src))::INT AS place
FROM unknown_uses GROUP BY src QUALIFY place <= 100
