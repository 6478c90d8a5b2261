-- uses: unknown_uses
SELECT src, min(used_at) AS first_seen_at, list(used_at ORDER BY used_at)[3] AS reached_at, count(*) AS n_sites
FROM unknown_uses GROUP BY src HAVING n_sites >= 3
