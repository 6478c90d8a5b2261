-- uses: latest_pages, sources
WITH RECURSIVE parameters AS (
    SELECT DISTINCT site, host,
           unnest(string_split(regexp_extract(split_part(url, '#', 1), '(?s)\?(.*)', 1), '&')) AS piece
    FROM latest_pages JOIN sources USING (response_id) WHERE host <> ''
), accounts AS (
    SELECT site, min(site) OVER (PARTITION BY host, piece) AS first_holder FROM parameters WHERE piece LIKE 'id=_%'
), ties(site, other) AS (
    SELECT site, first_holder FROM accounts UNION SELECT first_holder, site FROM accounts
), reached(site, origin) AS (
    SELECT site, site FROM accounts
    UNION
    SELECT other, origin FROM reached JOIN ties USING (site) WHERE origin < other
), members AS (SELECT site, min(origin) AS group_site FROM reached GROUP BY site)
SELECT site, group_site, count(*) OVER (PARTITION BY group_site) AS group_size, count(*)::INT AS n_accounts
FROM members JOIN accounts USING (site) GROUP BY site, group_site
